"""Expected-result SQL (DuckDB dialect) for the sky jobs, over the archive tables
registered as views under their names. Used by the tests to check each job
against an independent formulation of the same result."""

# Decimal text -> double, as the jobs define it (blanks at the ends ignored).
_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"


def _num(expr: str, typ: str = "DOUBLE") -> str:
    t = f"trim({expr}, ' \t')"
    return f"(CASE WHEN regexp_full_match({t}, '{_DEC}') THEN TRY_CAST({t} AS {typ}) END)"


# Dated science exposures with their six coordinate parts.
_SCIENCE_CTE_TEMPLATE = f"""
sci AS (
  SELECT
    string_split(right_ascension, ':')[1] AS ra_deg,
    string_split(right_ascension, ':')[2] AS ra_min,
    string_split(right_ascension, ':')[3] AS ra_sec,
    string_split(declination, ':')[1] AS dec_deg,
    string_split(declination, ':')[2] AS dec_min,
    string_split(declination, ':')[3] AS dec_sec,
    instrument,
    {_num('exposition_time', 'FLOAT')} AS exposition_time,
    CAST(epoch(TRY_STRPTIME(replace(template_start, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
      AS template_start_unix,
    regexp_full_match(replace(template_start, 'T', ' '),
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AS ts_ok
  FROM {{source}}
  WHERE category = 'SCIENCE' AND obs_type = 'OBJECT'
),
science AS (
  SELECT * EXCLUDE (ts_ok) FROM sci WHERE ts_ok AND template_start_unix IS NOT NULL
)"""
SCIENCE_CTE = _SCIENCE_CTE_TEMPLATE.replace("{source}", "observations")
# The keyed 1% sample of the log (seed 3, key dataset_id).
SAMPLED_SCIENCE_CTE = _SCIENCE_CTE_TEMPLATE.replace(
    "{source}",
    "(SELECT * FROM observations WHERE "
    "CAST(('0x' || substr(md5('3:' || dataset_id), 1, 8)) AS UBIGINT) < 0.01 * 4294967296)"
)

# Angles in degrees for both conventions.
ANGLES_CTE = f"""
angles AS (
  SELECT *,
    15.0 * ({_num('ra_deg')} + {_num('ra_min')} / 60.0 + {_num('ra_sec')} / 3600.0) AS ra_std,
    (CASE WHEN starts_with(trim(dec_deg, ' \t'), '-') THEN -1.0 ELSE 1.0 END)
      * (abs({_num('dec_deg')}) + {_num('dec_min')} / 60.0 + {_num('dec_sec')} / 3600.0) AS dec_std,
    ({_num('ra_deg')} + {_num('ra_min')} / 60.0 + {_num('ra_sec')} / 3600.0) AS ra_lit,
    ({_num('dec_deg')} + {_num('dec_min')} / 60.0 + {_num('dec_sec')} / 3600.0) AS dec_lit
  FROM science
)"""


def _rotation(ra: str, dec: str) -> str:
    a, d = f"radians({ra})", f"radians({dec})"
    vx, vy, vz = f"cos({d}) * cos({a})", f"cos({d}) * sin({a})", f"sin({d})"
    return f"""
    -0.05487556 * {vx} + -0.87343709 * {vy} + -0.48383502 * {vz} AS gx,
    0.49410943 * {vx} + -0.44482963 * {vy} + 0.74698225 * {vz} AS gy,
    -0.86766615 * {vx} + -0.19807637 * {vy} + 0.45598378 * {vz} AS gz"""


def _galactic_cte(convention: str) -> str:
    ra, dec = ("ra_std", "dec_std") if convention == "standard" else ("ra_lit", "dec_lit")
    return f"""
rot AS (SELECT *, {_rotation(ra, dec)} FROM angles),
galactic AS (
  SELECT
    CASE WHEN gx IS NOT NULL THEN
      CASE WHEN fmod(degrees(atan2(gy, gx)), 360.0) < 0
        THEN fmod(fmod(degrees(atan2(gy, gx)), 360.0) + 360.0, 360.0)
        ELSE fmod(degrees(atan2(gy, gx)), 360.0) END END AS gal_ra,
    CASE WHEN gx IS NOT NULL THEN degrees(atan2(gz, sqrt(gx * gx + gy * gy))) END AS gal_dec,
    instrument, exposition_time, template_start_unix
  FROM rot
)"""


GALACTIC_TRANSFORM = f"WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')} SELECT * FROM galactic"
GALACTIC_TRANSFORM_LITERAL = f"WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('literal')} SELECT * FROM galactic"

SCIENCE_EXPOSURE_ETL = f"WITH {SCIENCE_CTE} SELECT * FROM science"

_WEEKS_STANDARD = """
weeks AS (
  SELECT *,
    CAST(year(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER)) AS INTEGER) AS adjusted_year,
    CAST((dayofyear(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER)) - 1) // 7 AS BIGINT) AS adjusted_week
  FROM (SELECT *, CAST(to_timestamp(template_start_unix) AT TIME ZONE 'UTC' AS DATE) AS obs_date FROM galactic)
)"""

_WEEKS_LITERAL = """
weeks AS (
  SELECT * EXCLUDE (fm),
    CAST(CASE WHEN obs_date < fm THEN year(obs_date) - 1 ELSE year(obs_date) END AS INTEGER) AS adjusted_year,
    CAST(CASE WHEN obs_date < fm THEN 0 ELSE floor((obs_date - fm) / 7) END AS BIGINT) AS adjusted_week
  FROM (
    SELECT *,
      make_date(year(obs_date), 1, 1)
        + CAST(7 - ((isodow(make_date(year(obs_date), 1, 1)) - 1) % 7) AS INTEGER) AS fm
    FROM (SELECT *, CAST(to_timestamp(template_start_unix) AT TIME ZONE 'UTC' AS DATE) AS obs_date FROM galactic)
  )
)"""

MONDAY_WEEKS = f"WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')}, {_WEEKS_STANDARD} SELECT * FROM weeks"
MONDAY_WEEKS_LITERAL = (
    f"WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('literal')}, {_WEEKS_LITERAL} SELECT * FROM weeks"
)

_GRID_STANDARD = """
SELECT
  CAST(floor(gal_ra / 10) * 10 + 5 AS BIGINT) AS gal_ra,
  CAST(CASE WHEN gal_dec = 90 THEN 85 ELSE floor(gal_dec / 10) * 10 + 5 END AS BIGINT) AS gal_dec,
  instrument,
  count(*) AS observation_count,
  sum(CAST(exposition_time AS DOUBLE)) AS total_exposition_time
FROM {source}
GROUP BY ALL"""

SKY_GRID = f"WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')} " + _GRID_STANDARD.format(
    source="galactic"
)
PARQUET_ROUNDTRIP = SKY_GRID

SKY_GRID_LITERAL = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('literal')}
SELECT
  CAST(floor(CAST(CAST(gal_ra AS FLOAT) AS DOUBLE) / 10) * 10 + 5 AS BIGINT) AS gal_ra,
  CAST(floor(CAST(CAST(gal_dec AS FLOAT) AS DOUBLE) / 10) * 10 + 5 AS BIGINT) AS gal_dec,
  instrument,
  count(*) AS observation_count,
  sum(CAST(exposition_time AS DOUBLE)) AS total_exposition_time
FROM galactic
GROUP BY ALL"""

SKY_GRID_BY_YEAR = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')}, {_WEEKS_STANDARD}
SELECT
  adjusted_year,
  CAST(floor(gal_ra / 10) * 10 + 5 AS BIGINT) AS gal_ra,
  CAST(CASE WHEN gal_dec = 90 THEN 85 ELSE floor(gal_dec / 10) * 10 + 5 END AS BIGINT) AS gal_dec,
  instrument,
  count(*) AS observation_count,
  sum(CAST(exposition_time AS DOUBLE)) AS total_exposition_time
FROM weeks
GROUP BY ALL"""

DISTINCT_PERIODS = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')}, {_WEEKS_STANDARD}
SELECT adjusted_year, adjusted_week, count(*) AS rows FROM weeks GROUP BY ALL"""

PERIOD_SLICE = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')}, {_WEEKS_STANDARD}
SELECT template_start_unix, instrument, exposition_time, obs_date, adjusted_year, adjusted_week
FROM weeks WHERE adjusted_year = 2004"""

YEAR_CALENDAR_JOIN = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')}, {_WEEKS_STANDARD}
SELECT template_start_unix, instrument, obs_date, CAST(year(obs_date) AS INTEGER) AS year,
  make_date(year(obs_date), 1, 1)
    + CAST(7 - ((isodow(make_date(year(obs_date), 1, 1)) - 1) % 7) AS INTEGER) AS first_monday
FROM weeks"""

SAMPLED_SKY_GRID = f"""WITH {SAMPLED_SCIENCE_CTE},
{ANGLES_CTE}, {_galactic_cte('standard')}
SELECT
  CAST(floor(gal_ra / 10) * 10 + 5 AS BIGINT) AS gal_ra,
  CAST(CASE WHEN gal_dec = 90 THEN 85 ELSE floor(gal_dec / 10) * 10 + 5 END AS BIGINT) AS gal_dec,
  instrument,
  count(*) AS sampled_count,
  100.0 * count(*) AS estimated_count,
  100.0 * sum(CAST(exposition_time AS DOUBLE)) AS estimated_exposure
FROM galactic
GROUP BY ALL"""

PROGRAM_SKY_FOOTPRINT = f"""WITH sci AS (
  SELECT program_id, right_ascension, declination, instrument,
    {_num('exposition_time', 'FLOAT')} AS exposition_time,
    CAST(epoch(TRY_STRPTIME(replace(template_start, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
      AS template_start_unix
  FROM observations
  WHERE category = 'SCIENCE' AND obs_type = 'OBJECT'
    AND regexp_full_match(replace(template_start, 'T', ' '),
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), science AS (
  SELECT program_id,
    string_split(right_ascension, ':')[1] AS ra_deg, string_split(right_ascension, ':')[2] AS ra_min,
    string_split(right_ascension, ':')[3] AS ra_sec, string_split(declination, ':')[1] AS dec_deg,
    string_split(declination, ':')[2] AS dec_min, string_split(declination, ':')[3] AS dec_sec,
    instrument, exposition_time, template_start_unix,
    len(string_split(right_ascension, ':')) = 3 AND len(string_split(declination, ':')) = 3 AS three
  FROM sci WHERE template_start_unix IS NOT NULL
), {ANGLES_CTE.replace("FROM science", "FROM (SELECT * FROM science)")},
rot AS (SELECT *, {_rotation('ra_std', 'dec_std')} FROM angles),
cells AS (
  SELECT program_id, exposition_time,
    CAST(to_timestamp(template_start_unix) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
    CASE WHEN three AND gx IS NOT NULL THEN CAST(floor(
      (CASE WHEN fmod(degrees(atan2(gy, gx)), 360.0) < 0
        THEN fmod(fmod(degrees(atan2(gy, gx)), 360.0) + 360.0, 360.0)
        ELSE fmod(degrees(atan2(gy, gx)), 360.0) END) / 10) * 10 + 5 AS BIGINT) END AS gal_ra,
    CASE WHEN three AND gx IS NOT NULL THEN CAST(CASE WHEN degrees(atan2(gz, sqrt(gx * gx + gy * gy))) = 90 THEN 85
      ELSE floor(degrees(atan2(gz, sqrt(gx * gx + gy * gy))) / 10) * 10 + 5 END AS BIGINT) END AS gal_dec
  FROM rot
)
SELECT program_id, gal_ra, gal_dec, count(*) AS frames, sum(CAST(exposition_time AS DOUBLE)) AS exposure_s,
  min(obs_date) AS first_date, max(obs_date) AS last_date
FROM cells GROUP BY ALL"""

PREVIEW = f"""WITH {SCIENCE_CTE}
SELECT * FROM science
ORDER BY template_start_unix NULLS FIRST, instrument NULLS FIRST, ra_deg NULLS FIRST, ra_min NULLS FIRST,
  ra_sec NULLS FIRST, dec_deg NULLS FIRST, dec_min NULLS FIRST, dec_sec NULLS FIRST, exposition_time NULLS FIRST
LIMIT 20"""

STAGE_COUNTS = f"""WITH {SCIENCE_CTE}, {ANGLES_CTE}, {_galactic_cte('standard')},
grid AS ({_GRID_STANDARD.format(source="galactic")})
SELECT 'observations' AS stage, count(*) AS rows FROM observations
UNION ALL SELECT 'science_exposures', count(*) FROM science
UNION ALL SELECT 'galactic', count(*) FROM galactic
UNION ALL SELECT 'galactic_usable', count(gal_ra) FROM galactic
UNION ALL SELECT 'sky_grid', count(*) FROM grid"""
