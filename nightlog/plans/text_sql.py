"""Expected-result SQL (DuckDB dialect) for the script text jobs.

DuckDB's ``lower`` maps ``İ`` to a plain ``i`` and never produces a final
sigma, so the normalized-word SQL first spells out those two full case
mappings: ``İ`` becomes ``i`` plus U+0307 and a capital sigma that follows a
letter and ends the token's letters becomes ``ς``.
"""

_TOKENS = "unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+'))"
_CORE = "'[\\pL\\p{Nd}](?s:.*[\\pL\\p{Nd}])?|[\\pL\\p{Nd}]'"


def _normalized(token: str) -> str:
    full_case = f"regexp_replace(replace({token}, 'İ', 'i' || chr(775)), '(\\pL)Σ([^\\pL]*)$', '\\1ς\\2')"
    return f"regexp_extract(lower({full_case}), {_CORE})"


WORD_COUNT = f"""SELECT word, count(*) AS count FROM (SELECT {_TOKENS} AS word FROM script_lines) GROUP BY ALL"""

WORD_COUNT_NORMALIZED = f"""SELECT word, count(*) AS count FROM (
  SELECT {_normalized('tok')} AS word FROM (SELECT {_TOKENS} AS tok FROM script_lines)
) WHERE word <> '' GROUP BY ALL"""

COUNTS_EXPORT = f"""SELECT word || chr(9) || CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_NORMALIZED})"""

_SCRIPT_LINE = "'^\"([0-9]+)\" \"([^\"]*).*?\" \"(.*)\"[^\"]*$'"

QUOTED_SCAN = f"""SELECT script_id,
  TRY_CAST(regexp_extract(value, {_SCRIPT_LINE}, 1) AS INTEGER) AS line,
  regexp_extract(value, {_SCRIPT_LINE}, 2) AS character,
  replace(regexp_extract(value, {_SCRIPT_LINE}, 3), '\\"', '"') AS dialog
FROM script_lines WHERE line_no <> 1 AND regexp_matches(value, {_SCRIPT_LINE})"""

DIALOG_TABLE_LOAD = f"SELECT * FROM ({QUOTED_SCAN}) UNION ALL SELECT * FROM ({QUOTED_SCAN})"

TOP_SPEAKERS = f"""SELECT character, count(*) AS lines FROM ({QUOTED_SCAN}) GROUP BY ALL
ORDER BY lines DESC, character NULLS FIRST LIMIT 12"""

TOP_SPEAKERS_TABLE = """SELECT character, count(*) AS lines FROM dialogs GROUP BY ALL
ORDER BY lines DESC, character NULLS FIRST LIMIT 12"""

SELECT_FIELD = """WITH f AS (
  SELECT script_id, line_no, value,
    string_split(regexp_replace(value, ' "', chr(1) || '"', 'g'), chr(1)) AS parts
  FROM script_lines
), p AS (
  SELECT script_id, line_no, value,
    CASE WHEN len(parts) > 1 THEN
      regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END AS t
  FROM f
)
SELECT script_id, line_no,
  CASE WHEN t IS NULL THEN value
    WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, length(t) - 2)
    ELSE t END AS field
FROM p"""

TEXT_ROUNDTRIP = "SELECT script_id, line_no, value FROM script_lines"

SPEAKER_WORD_COUNTS = f"""WITH d AS ({QUOTED_SCAN}), w AS (
  SELECT character, {_normalized('tok')} AS word FROM (
    SELECT character, unnest(regexp_extract_all(dialog, '[^ \\t\\n\\r\\f]+')) AS tok FROM d)
)
SELECT d.character, d.lines, coalesce(w.words, 0) AS words
FROM (SELECT character, count(*) AS lines FROM d GROUP BY ALL) d
LEFT JOIN (SELECT character, count(*) AS words FROM w WHERE word <> '' GROUP BY ALL) w
  ON d.character IS NOT DISTINCT FROM w.character"""

SPEAKER_TOP_WORDS = f"""WITH d AS ({QUOTED_SCAN}), top AS ({TOP_SPEAKERS}), w AS (
  SELECT character, {_normalized('tok')} AS word FROM (
    SELECT character, unnest(regexp_extract_all(dialog, '[^ \\t\\n\\r\\f]+')) AS tok
    FROM d WHERE character IN (SELECT character FROM top))
), c AS (SELECT character, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL)
SELECT character, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY character ORDER BY count DESC, word) AS rank FROM c
) WHERE rank <= 10"""

SPEAKER_EXCHANGES = f"""WITH o AS (
  SELECT script_id, regexp_extract(value, {_SCRIPT_LINE}, 2) AS answered_by,
    lag(regexp_extract(value, {_SCRIPT_LINE}, 2)) OVER (PARTITION BY script_id ORDER BY line_no) AS speaker
  FROM script_lines WHERE line_no <> 1 AND regexp_matches(value, {_SCRIPT_LINE})
)
SELECT speaker, answered_by, count(*) AS exchanges, count(DISTINCT script_id) AS scripts
FROM o WHERE speaker <> answered_by GROUP BY ALL"""

SCRIPT_SEARCH_INDEX = f"""SELECT word, script_id, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos FROM (
  SELECT {_normalized('tok')} AS word, script_id, line_no FROM (SELECT {_TOKENS} AS tok, script_id, line_no FROM script_lines)
) WHERE word <> '' GROUP BY word, script_id"""

SCRIPT_PHRASES = f"""WITH d AS (
  SELECT row_number() OVER () AS id, regexp_extract_all(dialog, '[^ \\t\\n\\r\\f]+') AS toks FROM ({QUOTED_SCAN})
), w AS (
  SELECT id, i, {_normalized('tok')} AS word FROM (SELECT id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM d)
), p AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY id ORDER BY i) AS second FROM w WHERE word <> ''
), c AS (SELECT first, second, count(*) AS count FROM p WHERE second IS NOT NULL GROUP BY ALL)
SELECT first, second, count, CAST(sum(count) OVER (PARTITION BY first) AS DOUBLE)
  * sum(count) OVER (PARTITION BY second) / sum(count) OVER () AS expected FROM c"""

DIALOG_TABLE_CLEANUP = """WITH d AS (
  SELECT DISTINCT *, trim(character, chr(32) || chr(9)) AS name FROM dialogs
  WHERE NOT coalesce(line IS NULL AND dialog = 'dialog' AND lower(trim(character, chr(32) || chr(9))) = 'character', false)
), n AS (
  SELECT lower(name) AS speaker, name, row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) AS rank
  FROM d WHERE name IS NOT NULL GROUP BY name
)
SELECT DISTINCT script_id, line, n.name AS character, dialog
FROM d LEFT JOIN n ON lower(d.name) = n.speaker AND n.rank = 1"""
