"""Raw-line warehouse jobs against their expected-result SQL."""

import pytest

from nightlog.plans import staging, staging_sql
from tests.conftest import assert_same

CASES = [
    ("raw_import", staging.raw_import, staging_sql.RAW_IMPORT),
    ("column_width", staging.column_width, staging_sql.COLUMN_WIDTH),
    ("repair_delimiters", staging.repair_delimiters, staging_sql.REPAIR_DELIMITERS),
    ("repaired_width_check", staging.repaired_width_check, staging_sql.REPAIRED_WIDTH_CHECK),
    ("profile_values", staging.profile_values, staging_sql.PROFILE_VALUES),
    ("observation_warehouse_load", staging.observation_warehouse_load, staging_sql.OBSERVATION_WAREHOUSE_LOAD),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, places=5)


def test_import_derives_width_from_the_widest_line(spark):
    from nightlog.operators.staging import import_raw

    # made-up lines: the widest has five pieces
    lines = spark.createDataFrame(
        [(0, 1, "a,b"), (0, 2, "a,b,c,d,e"), (0, 3, "")], "shard long, line_no long, value string"
    )
    staged = import_raw(lines)
    assert staged.columns == ["shard", "line_no"] + [f"parametro_{i}" for i in range(5)]
    assert [tuple(r)[2:] for r in staged.orderBy("line_no").collect()] == [
        ("a", "b", None, None, None),
        ("a", "b", "c", "d", "e"),
        ("", None, None, None, None),
    ]


def test_positional_split_keeps_carriage_returns_and_drops_extra_pieces(spark):
    from nightlog.operators.staging import repair, stage_positional

    # made-up export lines: a trailing carriage return, a parenthesised comma,
    # more pieces than the width, and a blank line
    lines = spark.createDataFrame(
        [(0, 1, "a,b,\r"), (0, 2, "x,(y,z),w"), (0, 3, "1,2,3,4,5"), (0, 4, "")],
        "shard long, line_no long, value string",
    )
    raw = [tuple(r)[2:] for r in stage_positional(lines, width=3).orderBy("line_no").collect()]
    assert raw == [("a", "b", "\r"), ("x", "(y", "z)"), ("1", "2", "3"), ("", None, None)]
    fixed = [tuple(r)[2:] for r in stage_positional(repair(lines), width=3).orderBy("line_no").collect()]
    assert fixed[1] == ("x", "(y z)", "w")


def test_column_width_prefers_the_smaller_of_equally_common_widths(spark):
    from nightlog.operators.staging import column_width

    # made-up lines: widths 2 and 3 are equally common, one line is wider
    lines = spark.createDataFrame([("a,b",), ("c,d",), ("a,b,c",), ("d,e,f",), ("1,2,3,4,5",), ("",)], "value string")
    row = column_width(lines).first()
    assert (row["width"], row["lines"], row["short_lines"], row["long_lines"]) == (5, 6, 1, 3)


def test_import_of_files_of_unknown_width(spark, tmp_path):
    # made-up lines: a blank one, carriage returns before and not before the line's end
    (tmp_path / "a.csv").write_bytes(b"1,2,3\r\n\n")
    (tmp_path / "b.csv").write_bytes(b'"x,",\rz\n,\r\n')
    got = sorted(tuple(r) for r in staging.import_unknown_csv(spark, f"{tmp_path}/*.csv").collect())
    assert got == [(0, "parametro_0", 2, 2, 0), (1, "parametro_1", 2, 1, 1), (2, "parametro_2", 2, 0, 2)]


def test_profile_bounds_lose_no_value(spark):
    from nightlog.operators.staging import profile_values

    # made-up columns: many values, few values with nulls
    rows = spark.range(5000).selectExpr("CAST(id AS string) AS a", "IF(id % 3 = 0, NULL, CAST(id % 3 AS string)) AS b")
    got = profile_values(rows, ["a", "b"], limit=10, sample=0.2).collect()
    assert sorted(r["value"] for r in got if r["column_name"] == "a") == sorted(map(str, range(5000)))[:10]
    assert {r["value"] for r in got if r["column_name"] == "b"} == {None, "1", "2"}
