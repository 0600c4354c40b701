"""Expected-result SQL (DuckDB dialect) for the raw-line warehouse jobs.

The delimiter repair is written differently from the job, as an independent
check: a comma is inside an innermost pair of parentheses exactly when the
nearest parenthesis before it is '(' and the nearest after it is ')'. Each
comma's neighbours are found with string functions over the line's pieces.
"""

from nightlog.plans.log_sql import TYPED_OBSERVATIONS
from nightlog.schemas import LOG_FIELDS

# Repair: split at ',' and look, for every comma, at the text before and after.
_REPAIRED = """(
  SELECT shard, line_no, value, CASE WHEN len(pieces) = 1 THEN value ELSE
    list_reduce(list_transform(generate_series(1, len(pieces)), lambda i:
      CASE WHEN i = 1 THEN pieces[1] ELSE
        (CASE WHEN
           regexp_extract(array_to_string(pieces[1:i - 1], ','), '([()])[^()]*$', 1) = '('
           AND regexp_extract(array_to_string(pieces[i:], ','), '^[^()]*([()])', 1) = ')'
         THEN ' ' ELSE ',' END) || pieces[i] END),
      lambda a, b: a || b) END AS repaired
  FROM (SELECT *, string_split(value, ',') AS pieces FROM obs_csv_lines)
)"""


def _positions(source: str, empty_as_null: bool = False, width: int = 33, prefix: str = "parametro_") -> str:
    cols = []
    for i in range(width):
        piece = f"string_split({source}, ',')[{i + 1}]"
        cols.append(f"{'nullif(' + piece + ', ' + repr('') + ')' if empty_as_null else piece} AS {prefix}{i}")
    return ",\n  ".join(cols)


RAW_IMPORT = f"SELECT shard, line_no,\n  {_positions('value')}\nFROM obs_csv_lines"

REPAIR_DELIMITERS = f"SELECT shard, line_no, repaired AS value FROM {_REPAIRED}"

COLUMN_WIDTH = """WITH w AS (
  SELECT len(string_split(value, ',')) AS pieces, count(*) AS n FROM obs_csv_lines GROUP BY ALL
),
m AS (SELECT pieces AS mode FROM w ORDER BY n DESC, pieces LIMIT 1)
SELECT CAST(max(pieces) AS INTEGER) AS width, CAST(sum(n) AS BIGINT) AS lines,
  CAST(coalesce(sum(n) FILTER (WHERE pieces < mode), 0) AS BIGINT) AS short_lines,
  CAST(coalesce(sum(n) FILTER (WHERE pieces > mode), 0) AS BIGINT) AS long_lines
FROM w, m"""

REPAIRED_WIDTH_CHECK = f"""SELECT shard, count(*) AS lines, count(*) FILTER (WHERE value = '') AS blank,
  count(*) FILTER (WHERE value <> '' AND len(string_split(repaired, ',')) = 33) AS ok,
  count(*) FILTER (WHERE value <> '' AND len(string_split(repaired, ',')) < 33) AS short,
  count(*) FILTER (WHERE value <> '' AND len(string_split(repaired, ',')) > 33) AS long,
  count(*) FILTER (WHERE value <> '' AND len(string_split(value, ',')) = 33) AS before_ok
FROM {_REPAIRED} GROUP BY ALL"""

_PROFILE_UNION = " UNION ALL ".join(
    f"SELECT DISTINCT 'parametro_{i}' AS column_name, string_split(repaired, ',')[{i + 1}] AS value FROM {_REPAIRED}"
    for i in range(33)
)

PROFILE_VALUES = f"""SELECT column_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS r FROM ({_PROFILE_UNION})
) WHERE r <= 100"""

_LOG_NAMES = LOG_FIELDS

_CLEAN_LOG = (
    "(SELECT shard, line_no, "
    + ", ".join(
        f"nullif(string_split(repaired, ',')[{i + 1}], '') AS {name}" for i, name in enumerate(_LOG_NAMES)
    )
    + f" FROM {_REPAIRED})"
)

OBSERVATION_WAREHOUSE_LOAD = TYPED_OBSERVATIONS.replace("SELECT object,", "SELECT shard, line_no, object,", 1).replace(
    "FROM observations", f"FROM {_CLEAN_LOG}"
)
