"""Script text jobs against their expected-result SQL."""

import pytest

from nightlog.plans import text, text_sql
from tests.conftest import assert_same

CASES = [
    ("word_count", text.word_count, text_sql.WORD_COUNT),
    ("word_count_normalized", text.word_count_normalized, text_sql.WORD_COUNT_NORMALIZED),
    ("counts_export", text.counts_export, text_sql.COUNTS_EXPORT),
    ("speaker_exchanges", text.speaker_exchanges, text_sql.SPEAKER_EXCHANGES),
    ("script_search_index", text.script_search_index, text_sql.SCRIPT_SEARCH_INDEX),
    ("quoted_scan", text.quoted_scan, text_sql.QUOTED_SCAN),
    ("dialog_table_load", text.dialog_table_load, text_sql.DIALOG_TABLE_LOAD),
    ("top_speakers", text.top_speakers, text_sql.TOP_SPEAKERS),
    ("top_speakers_table", text.top_speakers_table, text_sql.TOP_SPEAKERS_TABLE),
    ("select_field", text.select_field, text_sql.SELECT_FIELD),
    ("text_roundtrip", text.text_roundtrip, text_sql.TEXT_ROUNDTRIP),
    ("speaker_word_counts", text.speaker_word_counts, text_sql.SPEAKER_WORD_COUNTS),
    ("speaker_top_words", text.speaker_top_words, text_sql.SPEAKER_TOP_WORDS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_unkeyed_sample_is_seeded(spark, small_dir):
    from nightlog.functions.sampling import sample_rows
    from nightlog.sources.tables import read_table

    obs = read_table(spark, small_dir, "observations")
    a = sample_rows(obs, 0.1, seed=3).count()
    assert a == sample_rows(obs, 0.1, seed=3).count()
    assert 0.07 * obs.count() < a < 0.13 * obs.count()


def test_dialogue_table_is_commented_listed_and_loaded_twice(spark, small_dir, tmp_path):
    from nightlog.plans.text import DIALOGUE_COMMENT, load_dialogue_table
    from nightlog.sources.tables import read_table

    lines = read_table(spark, small_dir, "script_lines")
    before = spark.catalog.currentDatabase()
    table = load_dialogue_table(spark, lines, "scripts_test", "dialogue", str(tmp_path / "t"), loads=2)
    assert spark.catalog.currentDatabase() == before
    assert spark.catalog.getTable("scripts_test.dialogue").description == DIALOGUE_COMMENT
    assert "dialogue" in [t.name for t in spark.catalog.listTables("scripts_test")]
    once = table.count() // 2
    assert table.distinct().count() <= once and table.count() == 2 * once


def test_parse_script_lines_on_odd_lines(spark):
    from nightlog.operators.text import parse_script_lines

    # made-up script lines covering the quirks of real script files
    lines = [
        (1, '"character" "dialog"'),
        (2, '"1" "PILOT ONE" "Ready, tower."'),
        (3, '"2" "B" "say "go" now"'),
        (4, '"3" "KAEL VORN " "he said \\"hi\\""   '),
        (5, '"4" "C" ""'),
        (6, "(stage direction, no quotes)"),
        (7, ""),
        (8, '"5" "Kael Vorn" "tab\tinside"'),
    ]
    df = spark.createDataFrame([(9, n, v) for n, v in lines], "script_id long, line_no long, value string")
    got = [tuple(r) for r in parse_script_lines(df).orderBy("line").collect()]
    assert got == [
        (9, 1, "PILOT ONE", "Ready, tower."),
        (9, 2, "B", 'say "go" now'),
        (9, 3, "KAEL VORN ", 'he said "hi"'),
        (9, 4, "C", ""),
        (9, 5, "Kael Vorn", "tab\tinside"),
    ]


def test_top_speakers_ties_and_null_names(spark):
    from nightlog.operators.text import top_speakers

    # made-up dialogue rows: ties on line counts, a null speaker, case variants
    names = ["B"] * 3 + ["A"] * 3 + [None] * 3 + ["a"] * 2 + ["C "] * 2 + [f"S{i}" for i in range(10)]
    df = spark.createDataFrame([(n,) for n in names], "character string")
    got = [(r["character"], r["lines"]) for r in top_speakers(df, 12).collect()]
    assert got[:5] == [(None, 3), ("A", 3), ("B", 3), ("C ", 2), ("a", 2)]
    assert len(got) == 12 and got[5:] == [(f"S{i}", 1) for i in range(7)]


def test_line_separators_inside_text_are_kept(spark, tmp_path):
    from nightlog.operators.text import parse_script_lines, word_count
    from nightlog.plans.text import read_counts_text, write_counts_text

    lines = spark.createDataFrame([(1, 2, '"1" "ANNA" "so\u0085it\u2028goes"')], "script_id long, line_no long, value string")
    assert parse_script_lines(lines).count() == 1
    write_counts_text(word_count(lines), str(tmp_path / "counts"))
    counts = {r["word"]: r["count"] for r in read_counts_text(spark, str(tmp_path / "counts")).collect()}
    assert counts == {'"1"': 1, '"ANNA"': 1, '"so\u0085it\u2028goes"': 1}


def test_speakers_answer_across_skipped_lines_and_chunks(spark):
    from nightlog.operators.text import speaker_exchanges

    # made-up dialogue: a stage direction between two speakers, one speaking twice
    said = ["header", '"1" "ANA" "Hi"', "(a door)", '"2" "BO" "Yes"', '"3" "BO" "No"', '"4" "ANA" ""']
    lines = spark.createDataFrame([(s, i + 1, v) for s in (1, 2) for i, v in enumerate(said)], "script_id long, line_no long, value string")
    for chunk in (1, 2, 100):
        got = sorted(tuple(r) for r in speaker_exchanges(lines, chunk).collect())
        assert got == [("ANA", "BO", 2, 2), ("BO", "ANA", 2, 2)]


def test_a_look_up_reads_one_folder_of_the_index(spark, tmp_path):
    # made-up lines
    lines = spark.createDataFrame([(1, 1, "Red, red"), (1, 2, "blue RED"), (2, 1, "red")], "script_id long, line_no long, value string")
    text.write_search_index(lines, str(tmp_path / "index"))
    found = text.look_up(spark, str(tmp_path / "index"), "red")
    assert sorted(tuple(r) for r in found.collect()) == [("red", 1, 3, [1, 2]), ("red", 2, 1, [1])]
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString()


def test_text_files_are_analysed_into_a_new_folder(spark, tmp_path):
    # made-up scripts
    (tmp_path / "a.txt").write_text('"character" "dialog"\n"1" "ANN" "Hello, hello"\n\n"2" "BEN" "Oh\ttab"\r\n', newline="")
    (tmp_path / "b.txt").write_text('"1" "HEADER" "x"\n"2" "ANN" "oh ²"\n', newline="")
    paths, out = [str(tmp_path / n) for n in ("a.txt", "b.txt")], str(tmp_path / "reports/scripts")
    got = text.analyse_text_files(spark, paths, out).collect()
    lines = {name: [r.value for r in got if r.dataset == name] for name in ("words", "fields", "speakers")}
    assert lines["speakers"] == ["ANN\t2", "BEN\t1"]
    assert sorted(lines["fields"]) == sorted(["dialog", "ANN", "", "BEN", "HEADER", "ANN"])
    assert {"hello\t2", "oh\t2", "ann\t2", "tab\t1", "header\t1"} <= set(lines["words"]) and "" not in lines["words"]
    for part in (tmp_path / "reports/scripts/words").glob("part-*"):
        words = [line.split("\t")[0] for line in part.read_text().splitlines()]
        assert words == sorted(words)
    with pytest.raises(FileExistsError):
        text.analyse_text_files(spark, paths[::-1], out)
    again = text.analyse_text_files(spark, paths[::-1], out + "-2").collect()
    assert sorted(again) == sorted(got)
