"""Expected-result SQL (DuckDB dialect) for the observation log jobs."""

from nightlog.plans.sky_sql import _num
from nightlog.schemas import LOG_FIELDS

_SCIENCE = "(category = 'SCIENCE' AND obs_type = 'OBJECT')"
_FLEX_TS = (
    "(CASE WHEN regexp_full_match(obs_timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') "
    "THEN TRY_CAST(replace(obs_timestamp, 'T', ' ') AS TIMESTAMP) END)"
)
_STRICT_TS = (
    "(CASE WHEN regexp_full_match(replace(template_start, 'T', ' '), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_STRPTIME(replace(template_start, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
)


def _angle_status(c: str) -> str:
    parts = [f"string_split({c}, ':')[{i}]" for i in (1, 2, 3)]
    return f"""(CASE WHEN {c} IS NULL THEN 'null'
      WHEN len(string_split({c}, ':')) <> 3 THEN 'parts'
      WHEN {_num(parts[0])} IS NULL OR {_num(parts[1])} IS NULL OR {_num(parts[2])} IS NULL THEN 'number'
      ELSE 'ok' END)"""


def _dec_standard(c: str) -> str:
    parts = [f"string_split({c}, ':')[{i}]" for i in (1, 2, 3)]
    return f"""(CASE WHEN len(string_split({c}, ':')) = 3 THEN
      (CASE WHEN starts_with(trim({c}, ' \t'), '-') THEN -1.0 ELSE 1.0 END)
      * (abs({_num(parts[0])}) + {_num(parts[1])} / 60.0 + {_num(parts[2])} / 3600.0) END)"""


def _ra_standard(c: str) -> str:
    parts = [f"string_split({c}, ':')[{i}]" for i in (1, 2, 3)]
    return f"""(CASE WHEN len(string_split({c}, ':')) = 3 THEN
      15.0 * ({_num(parts[0])} + {_num(parts[1])} / 60.0 + {_num(parts[2])} / 3600.0) END)"""


COUNT_BY_MODE = "SELECT obs_nature, count(*) AS observation_count FROM observations GROUP BY ALL"

AVG_DECLINATION = f"""SELECT instrument, avg({_dec_standard('declination')}) AS avg_declination
FROM observations GROUP BY ALL"""

SEEING_BY_HOUR = f"""SELECT CAST(hour({_FLEX_TS}) AS INTEGER) AS hour,
  avg(CAST({_num('seeing', 'FLOAT')} AS DOUBLE)) AS avg_seeing
FROM observations GROUP BY ALL ORDER BY hour NULLS FIRST"""

DROP_INCOMPLETE = """SELECT * FROM observations
WHERE right_ascension IS NOT NULL AND declination IS NOT NULL AND template_start IS NOT NULL
  AND exposition_time IS NOT NULL AND instrument IS NOT NULL"""

RELEASE_SCHEDULE = f"""SELECT
  CAST(date_trunc('month', CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN TRY_CAST(release_date AS DATE) END) AS DATE) AS month,
  count(*) AS frames,
  sum(CASE WHEN {_SCIENCE} THEN {_num('exposition_time')} END) / 3600.0 AS science_hours
FROM observations GROUP BY ALL"""

COORDINATE_PARSE_REPORT = f"""SELECT instrument, {_angle_status('right_ascension')} AS ra_status,
  {_angle_status('declination')} AS dec_status, count(*) AS rows
FROM observations WHERE {_SCIENCE} GROUP BY ALL"""

INSTRUMENT_WEEKLY_EXPOSURE = f"""WITH s AS (
  SELECT instrument, CAST({_STRICT_TS} AS DATE) AS d, {_num('exposition_time')} AS exposure
  FROM observations WHERE {_SCIENCE}
), m AS (SELECT *, d - CAST(isodow(d) - 1 AS INTEGER) AS monday FROM s WHERE d IS NOT NULL)
SELECT instrument, CAST(year(monday) AS INTEGER) AS adjusted_year,
  CAST((dayofyear(monday) - 1) // 7 AS BIGINT) AS adjusted_week,
  count(*) AS frames, sum(exposure) / 3600.0 AS exposure_hours
FROM m GROUP BY ALL"""

PROGRAM_EXPOSURE_SUMMARY = f"""SELECT program_id, count(*) AS frames,
  count(*) FILTER (WHERE {_SCIENCE}) AS science_frames,
  sum(CASE WHEN {_SCIENCE} THEN {_num('exposition_time')} END) AS science_exposure_s,
  min(CAST({_FLEX_TS} AS DATE)) AS first_date, max(CAST({_FLEX_TS} AS DATE)) AS last_date,
  count(DISTINCT instrument) AS instruments
FROM observations GROUP BY ALL"""

NIGHTLY_INSTRUMENT_LOG = f"""SELECT CAST({_FLEX_TS} - INTERVAL 12 HOUR AS DATE) AS night, instrument,
  count(*) AS frames, count(*) FILTER (WHERE {_SCIENCE}) AS science_frames,
  avg({_num('seeing')}) AS mean_seeing
FROM observations WHERE {_FLEX_TS} IS NOT NULL GROUP BY ALL"""

INSTRUMENT_DOWNTIME_NIGHTS = f"""WITH nights AS (
  SELECT DISTINCT instrument, CAST({_FLEX_TS} - INTERVAL 12 HOUR AS DATE) AS night
  FROM observations WHERE {_FLEX_TS} IS NOT NULL AND instrument IS NOT NULL
), period AS (
  SELECT instrument, CAST(unnest(generate_series(min(night), max(night), INTERVAL 1 DAY)) AS DATE) AS night
  FROM nights GROUP BY instrument
), missed AS (SELECT * FROM period ANTI JOIN nights USING (instrument, night)
), runs AS (
  SELECT *, night - CAST(row_number() OVER (PARTITION BY instrument ORDER BY night) AS INTEGER) AS run FROM missed
)
SELECT instrument, night, count(*) OVER (PARTITION BY instrument, run) AS gap_nights FROM runs"""

INVESTIGATOR_PROGRAMS = """WITH numbered AS (
  SELECT row_number() OVER () AS r, program_id, investigators FROM observations WHERE investigators IS NOT NULL
), names AS (
  SELECT DISTINCT r, program_id,
    regexp_replace(unnest(string_split(investigators, ';')), '^[ \t]+|[ \t]+$', '', 'g') AS investigator
  FROM numbered
)
SELECT investigator, count(DISTINCT program_id) AS programs, count(*) AS frames
FROM names WHERE investigator <> '' GROUP BY ALL"""

TOP_TARGETS_BY_EXPOSURE = f"""WITH t AS (
  SELECT obs_name, coalesce(sum({_num('exposition_time')}), 0.0) AS total_exposure_s, count(*) AS frames
  FROM observations WHERE {_SCIENCE} AND obs_name IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_exposure_s DESC, frames DESC, obs_name) AS INTEGER) AS rank,
  obs_name, total_exposure_s, frames
FROM t ORDER BY rank LIMIT 20"""

CORRECTED_FRAMES = """SELECT dataset_id, count(*) AS copies,
  count(DISTINCT (object, right_ascension, declination, obs_timestamp, program_id, investigators, obs_mode,
    title, program_type, instrument, category, obs_type, obs_nature, dataset_id, obs_file, release_date,
    obs_name, obs_id, template_id, template_start, exposition_time, filter_lambda_min, filter_lambda_max,
    filter, grism, grating, slit, obs_mjd, airmass, seeing, distance, position)) AS versions,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM observations GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVALS_REPORT = f"""WITH t AS (
  SELECT shard, ingested_at, CAST({_FLEX_TS} AS TIMESTAMPTZ) AS taken FROM observations
)
SELECT shard, count(*) AS rows, count(*) FILTER (WHERE taken IS NULL) AS undated,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(taken) > 30 * 86400000000) AS late,
  max((epoch_us(ingested_at) - epoch_us(taken)) / 86400000000.0) AS max_delay_days
FROM t GROUP BY ALL"""

_ALL_FIELDS = (
    "object, right_ascension, declination, obs_timestamp, program_id, investigators, obs_mode, title, "
    "program_type, instrument, category, obs_type, obs_nature, dataset_id, obs_file, release_date, obs_name, "
    "obs_id, template_id, template_start, exposition_time, filter_lambda_min, filter_lambda_max, filter, "
    "grism, grating, slit, obs_mjd, airmass, seeing, distance, position"
)
_DESC_FIELDS = ", ".join(f"{c} DESC NULLS LAST" for c in _ALL_FIELDS.split(", "))

DEDUPE_OBSERVATIONS = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id
    ORDER BY ingested_at DESC NULLS LAST, shard DESC NULLS LAST, {_DESC_FIELDS}) AS rn
  FROM observations
) WHERE rn = 1"""

OBSERVATIONS_UPSERT = DEDUPE_OBSERVATIONS

SEEDED_SAMPLE = """SELECT * FROM observations
WHERE CAST(('0x' || substr(md5('3:' || dataset_id), 1, 8)) AS UBIGINT) < 0.01 * 4294967296"""

TYPED_OBSERVATIONS = f"""SELECT object, {_ra_standard('right_ascension')} AS right_ascension,
  {_dec_standard('declination')} AS declination,
  {_FLEX_TS} AS obs_timestamp, program_id, investigators, obs_mode, title, program_type, instrument,
  category, obs_type, obs_nature, dataset_id, obs_file,
  CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN TRY_CAST(release_date AS DATE) END AS release_date,
  obs_name, obs_id, template_id,
  {_FLEX_TS.replace('obs_timestamp', 'template_start')} AS template_start,
  {_num('exposition_time', 'FLOAT')} AS exposition_time,
  {_num('filter_lambda_min', 'FLOAT')} AS filter_lambda_min,
  {_num('filter_lambda_max', 'FLOAT')} AS filter_lambda_max,
  filter, grism, grating, slit, {_num('obs_mjd')} AS obs_mjd,
  {_num('airmass', 'FLOAT')} AS airmass, {_num('seeing', 'FLOAT')} AS seeing, distance, position
FROM observations"""

OBSERVATION_VALIDATION = f"""WITH v AS (
  SELECT dataset_id, shard, ingested_at,
    CASE WHEN {_FLEX_TS} IS NULL THEN 'bad_obs_timestamp'
      WHEN {_STRICT_TS} IS NULL THEN 'bad_template_start'
      WHEN {_num('exposition_time')} IS NULL OR {_num('exposition_time')} < 0 THEN 'bad_exposure'
      WHEN coalesce({_SCIENCE}, false) AND ({_angle_status('right_ascension')} <> 'ok'
        OR {_angle_status('declination')} <> 'ok') THEN 'bad_coordinates'
    END AS reason
  FROM observations
)
SELECT dataset_id, shard, ingested_at, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status,
  reason FROM v"""

SEEING_TREND_BY_INSTRUMENT_COUNTS = f"""SELECT instrument,
  CAST(date_trunc('month', CAST({_FLEX_TS} AS DATE)) AS DATE) AS month, count(*) AS frames
FROM observations WHERE {_FLEX_TS} IS NOT NULL AND {_num('seeing')} IS NOT NULL GROUP BY ALL"""

TARGET_FILTER_COVERAGE = f"""SELECT obs_name, filter, count(*) AS frames,
  sum({_num('exposition_time')}) AS exposure_s, count(DISTINCT instrument) AS instruments
FROM observations WHERE {_SCIENCE} AND obs_name IS NOT NULL GROUP BY ALL"""

_ASC_FIELDS = ", ".join(f"{c} NULLS FIRST" for c in LOG_FIELDS)

FRAME_CHANGE_LOG = "WITH o AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ingested_at, shard, " + _ASC_FIELDS + """) AS n
  FROM observations), p AS (SELECT b AS old, a AS new FROM o a JOIN o b ON a.dataset_id = b.dataset_id AND a.n = b.n + 1)
""" + " UNION ALL ".join(
    f"SELECT new.dataset_id AS dataset_id, new.ingested_at AS changed_at, new.shard AS shard, '{c}' AS field, old.{c} AS old_value, new.{c} AS new_value "
    f"FROM p WHERE old.{c} IS DISTINCT FROM new.{c}"
    for c in LOG_FIELDS
)

OBSERVING_BLOCKS = f"""WITH f AS (
  SELECT instrument, program_id, dataset_id, {_FLEX_TS} AS t FROM ({DEDUPE_OBSERVATIONS}) WHERE instrument IS NOT NULL
), n AS (
  SELECT *, CAST(t - INTERVAL 12 HOUR AS DATE) AS night FROM f WHERE t IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS i, lag(program_id) OVER w AS before FROM n
  WINDOW w AS (PARTITION BY instrument, night ORDER BY t, dataset_id)
), b AS (
  SELECT *, sum(CASE WHEN i = 1 OR program_id IS DISTINCT FROM before THEN 1 ELSE 0 END)
    OVER (PARTITION BY instrument, night ORDER BY i) AS block FROM o
), g AS (
  SELECT instrument, night, CAST(block AS BIGINT) AS block, any_value(program_id) AS program_id, count(*) AS frames,
    min(t) AS first_frame, max(t) AS last_frame FROM b GROUP BY instrument, night, block
)
SELECT *, epoch_us(first_frame - lag(last_frame) OVER (PARTITION BY instrument, night ORDER BY block)) / 1e6 AS gap_before_s FROM g"""

CALIBRATION_MATCHING = f"""WITH f AS (
  SELECT *, epoch_us({_FLEX_TS}) AS us FROM ({DEDUPE_OBSERVATIONS})
), s AS (
  SELECT f.*, k.calib_type FROM f, (SELECT unnest(['BIAS', 'DARK', 'FLAT', 'LAMP', 'WAVE']) AS calib_type) k
  WHERE us IS NOT NULL AND category = 'SCIENCE' AND obs_type = 'OBJECT'
), c AS (SELECT * FROM f WHERE us IS NOT NULL AND category = 'CALIB'),
m AS (
  SELECT s.dataset_id, s.calib_type, min(struct_pack(gap := abs(c.us - s.us), us := c.us, id := c.dataset_id)) AS best
  FROM s JOIN c ON c.obs_type = s.calib_type AND c.instrument IS NOT DISTINCT FROM s.instrument
    AND (s.calib_type IN ('BIAS', 'DARK') OR (c.filter IS NOT DISTINCT FROM s.filter AND c.grism IS NOT DISTINCT FROM s.grism
      AND c.grating IS NOT DISTINCT FROM s.grating AND c.slit IS NOT DISTINCT FROM s.slit))
  GROUP BY ALL
)
SELECT s.dataset_id, s.calib_type, best.id AS calib_id, best.gap / 1e6 AS gap_seconds FROM s LEFT JOIN m USING (dataset_id, calib_type)"""

TARGET_CROSSMATCH = f"""WITH f AS (
  SELECT dataset_id, obs_name, {_ra_standard('right_ascension')} AS ra, {_dec_standard('declination')} AS dec
  FROM ({DEDUPE_OBSERVATIONS}) WHERE {_SCIENCE}
), v AS (
  SELECT *, cos(radians(dec)) * cos(radians(ra)) AS x, cos(radians(dec)) * sin(radians(ra)) AS y, sin(radians(dec)) AS z
  FROM f WHERE ra IS NOT NULL AND dec IS NOT NULL
), t AS (
  SELECT obs_name AS target, min_by(struct_pack(x := x, y := y, z := z), dataset_id) AS p FROM v WHERE obs_name IS NOT NULL GROUP BY obs_name
), d AS (
  SELECT target, dataset_id, 7200 * degrees(asin(least(1, sqrt((p.x - x) ** 2 + (p.y - y) ** 2 + (p.z - z) ** 2) / 2))) AS apart
  FROM t JOIN v ON abs(p.z - z) < 0.0003 AND abs(p.x - x) < 0.0003 AND abs(p.y - y) < 0.0003
)
SELECT target, dataset_id, round(apart, 3) AS separation_arcsec FROM d WHERE apart <= 60"""

NIGHT_TIME_USE = f"""WITH t AS (
  SELECT instrument, dataset_id, {_FLEX_TS} AS t, {_num('exposition_time')} AS x FROM ({DEDUPE_OBSERVATIONS}) WHERE instrument IS NOT NULL
), f AS (
  SELECT instrument, dataset_id, CAST(t - INTERVAL 12 HOUR AS DATE) AS night, epoch_us(t) AS s, epoch_us(t) + round(x * 1e6) AS e
  FROM t WHERE t IS NOT NULL AND x >= 0
), o AS (
  SELECT *, coalesce(max(e) OVER (PARTITION BY instrument, night ORDER BY s, e, dataset_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s) AS before FROM f
), p AS (
  SELECT DISTINCT a.dataset_id AS overlapping FROM f a JOIN f b ON a.instrument = b.instrument AND a.night = b.night
    AND a.dataset_id <> b.dataset_id AND greatest(a.s, b.s) < least(a.e, b.e)
)
SELECT instrument, night, count(*) AS frames, round((max(e) - min(s)) / 1e6, 4) AS span_s,
  round(sum(greatest(0, e - greatest(s, before))) / 1e6, 4) AS open_s,
  round(max(greatest(0, s - before)) / 1e6, 4) AS longest_pause_s, count(overlapping) AS overlapping
FROM o LEFT JOIN p ON dataset_id = overlapping GROUP BY instrument, night"""

_PROGRAM_FIELDS = ["title", "investigators", "program_type", "obs_mode"]
PROGRAM_CATALOGUE = f"""WITH f AS (SELECT * FROM ({DEDUPE_OBSERVATIONS}) WHERE program_id IS NOT NULL),
{", ".join(f"""_{c} AS (
  SELECT program_id, first({c} ORDER BY n DESC, {c}) AS {c}, count(*) AS versions
  FROM (SELECT program_id, {c}, count(*) AS n FROM f WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY program_id
)""" for c in _PROGRAM_FIELDS)}
SELECT program_id, count(*) AS frames, {", ".join(f"any_value(_{c}.{c}) AS {c}" for c in _PROGRAM_FIELDS)},
  list_filter([{", ".join(f"CASE WHEN any_value(_{c}.versions) > 1 THEN '{c}' END" for c in _PROGRAM_FIELDS)}], lambda x: x IS NOT NULL) AS disputed
FROM f {" ".join(f"LEFT JOIN _{c} USING (program_id)" for c in _PROGRAM_FIELDS)} GROUP BY program_id"""

PROGRAM_OVERLAPS = f"""WITH f AS (
  SELECT dataset_id, program_id, instrument, filter, {_ra_standard('right_ascension')} AS ra, {_dec_standard('declination')} AS dec
  FROM ({DEDUPE_OBSERVATIONS}) WHERE {_SCIENCE} AND program_id IS NOT NULL
), v AS (
  SELECT *, cos(radians(dec)) * cos(radians(ra)) AS x, cos(radians(dec)) * sin(radians(ra)) AS y, sin(radians(dec)) AS z
  FROM f WHERE ra IS NOT NULL AND dec IS NOT NULL
)
SELECT a.program_id AS program_a, b.program_id AS program_b, a.instrument, a.filter,
  count(DISTINCT a.dataset_id) AS frames_a, count(DISTINCT b.dataset_id) AS frames_b
FROM v a JOIN v b ON a.program_id < b.program_id AND a.instrument IS NOT DISTINCT FROM b.instrument AND a.filter IS NOT DISTINCT FROM b.filter
  AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) <= 2 * sin(radians(0.5 / 60))
GROUP BY a.program_id, b.program_id, a.instrument, a.filter"""
