"""Recovered export lines, cleaned dialogue and program tables, on made-up rows."""

import datetime as dt

import pytest

from nightlog.functions.lines import split_export_line
from nightlog.plans import log, text, text_sql
from nightlog.schemas import LOG_FIELDS
from nightlog.sources.tables import read_table
from tests.conftest import assert_same, rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["script_phrases", "dialog_table_cleanup"])
def test_dialogue_jobs_match_their_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(text, name)(spark, data_dir), data_dir, getattr(text_sql, name.upper()))


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,", ["a", "b", ""]),
        ('"a,""b""",(c,(d,e),f)),g', ['a,"b"', "(c,(d,e),f))", "g"]),
        ('a"b,c"d,) ,', ['a"b', 'c"d', ") ", ""]),
        ('"",""', ["", ""]),
        ('"a"b,c', None),
        ('"a,b', None),
        ('"a""', None),
        ("a,(b,c", None),
        ("(" * 50_000 + "," + ")" * 50_000 + ",x", ["(" * 50_000 + "," + ")" * 50_000, "x"]),
    ],
)
def test_export_fields(line, fields):
    assert split_export_line(line) == fields


def test_cleaning_dialogue_again_changes_nothing(spark, odd_dir, tmp_path):
    dialogue = read_table(spark, odd_dir, "dialogs")
    cleaned = text.clean_dialogue(spark, dialogue, str(tmp_path / "a"))
    again = text.clean_dialogue(spark, cleaned, str(tmp_path / "b"))
    doubled = text.clean_dialogue(spark, dialogue.union(dialogue.where("script_id % 2 = 0")), str(tmp_path / "c"))
    assert rows_of(cleaned) == rows_of(again) == rows_of(doubled)
    dropped = spark.read.parquet(str(tmp_path / "a" / "dropped")).selectExpr("sum(headers + copies)").first()[0]
    assert dropped == dialogue.count() - cleaned.count()


def test_program_store_keeps_exceptions(spark, tmp_path):
    at = dt.datetime(2005, 1, 1)
    frames = [
        dict(dataset_id="a", program_id="P", title="x"),
        dict(dataset_id="b", program_id="P", title="x"),
        dict(dataset_id="c", program_id="P", title=""),
        dict(dataset_id="d", program_id="P"),
        dict(dataset_id="e", title="y"),
        dict(dataset_id="f", program_id="Q"),
    ]
    rows = [(*[r.get(f) for f in LOG_FIELDS], 0, at) for r in frames]
    made_up = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in LOG_FIELDS) + ", shard long, ingested_at timestamp")
    folder = str(tmp_path / "programs")
    assert rows_of(log.store_by_program(spark, made_up, folder)) == [("P", 4, "x", None, None, None, ["title"]), ("Q", 1, *[None] * 4, [])]
    assert rows_of(spark.read.parquet(f"{folder}/exceptions").select("dataset_id", "title")) == [("c", ""), ("d", None), ("e", "y")]
