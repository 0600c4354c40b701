"""Column helpers on hand-made edge cases with independently known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightlog.functions.angles import angle_status, declination_degrees, right_ascension_degrees
from nightlog.functions.lines import repair_delimiters
from nightlog.functions.sampling import keyed_sample_condition
from nightlog.functions.text import normalized_words, select_field, tokens
from nightlog.functions.times import strict_utc_seconds, timestamp_ntz_flexible
from nightlog.operators.science import to_galactic_rows

# (name, RA text, Dec text, standard (l, b), literal (l, b)); l, b from spherical
# trigonometry with the J2000 pole (192.85948, 27.12825) and node 122.93192.
SKY = [
    ("origin", "00:00:00.00", "+00:00:00.0", (96.33727, -60.18855), (96.33727, -60.18855)),
    ("galactic centre", "17:45:40.04", "-29:00:28.1", (359.94425, -0.04616), (237.38418, -85.29060)),
    ("M31", "00:42:44.30", "+41:16:09.0", (121.17424, -21.57289), (113.19912, -20.68251)),
    ("LMC", "05:23:34.50", "-69:45:22.0", (280.46525, -32.88854), (307.11211, -48.64124)),
    ("negative zero", "12:00:00.00", "-00:30:00.0", (276.73247, 59.72936), (121.07911, -62.35938)),
]


def _science(spark, ra, dec):
    parts = [*(ra.split(":") + [None] * 3)[:3], *(dec.split(":") + [None] * 3)[:3]]
    return spark.createDataFrame(
        [(*parts, "X", 1.0, 0)],
        "ra_deg string, ra_min string, ra_sec string, dec_deg string, dec_min string, dec_sec string, "
        "instrument string, exposition_time float, template_start_unix bigint",
    )


@pytest.mark.parametrize("name,ra,dec,std,lit", SKY, ids=[s[0] for s in SKY])
def test_galactic_positions(spark, name, ra, dec, std, lit):
    for convention, expected in (("standard", std), ("literal", lit)):
        row = to_galactic_rows(_science(spark, ra, dec), convention).first()
        assert row["gal_ra"] == pytest.approx(expected[0], abs=1e-4)
        assert row["gal_dec"] == pytest.approx(expected[1], abs=1e-4)


def test_missing_part_gives_null_angles(spark):
    row = to_galactic_rows(_science(spark, "12:00:00.00", "12:30"), "standard").first()
    assert row["gal_ra"] is None and row["gal_dec"] is None


def test_angle_parsing_and_status(spark):
    df = spark.createDataFrame(
        [("-00:30:00.0",), (" 12:30:00",), ("12:30",), ("NaN",), ("1:2:x",), (None,), ("24:00:00.00",)], "t string"
    )
    got = df.select(
        declination_degrees(F.col("t")).alias("d"),
        right_ascension_degrees(F.col("t")).alias("r"),
        angle_status(F.col("t")).alias("s"),
    ).collect()
    assert got[0]["d"] == pytest.approx(-0.5) and got[0]["s"] == "ok"
    assert got[1]["d"] == pytest.approx(12.5) and got[1]["r"] == pytest.approx(187.5)
    assert [r["s"] for r in got[2:]] == ["parts", "parts", "number", "null", "ok"]
    assert got[6]["r"] == pytest.approx(360.0)


WEEKS = [
    ("2017-01-02", (2017, 0), (2017, 0)),
    ("2018-01-01", (2018, 0), (2017, 0)),
    ("2018-01-08", (2018, 1), (2018, 0)),
    ("2018-12-31", (2018, 52), (2018, 51)),
    ("2019-01-06", (2018, 52), (2018, 0)),
    ("2019-01-07", (2019, 0), (2019, 0)),
]


def test_strict_and_flexible_times(spark):
    df = spark.createDataFrame(
        [("2000-01-01T16:41:48",), ("2000-01-01 16:41:48",), ("2000-01-01T16:41:48.5",), ("unknown",), (None,),
         ("2001-02-30T10:00:00",)],
        "t string",
    )
    got = df.select(strict_utc_seconds(F.col("t")), timestamp_ntz_flexible(F.col("t"))).collect()
    assert [r[0] for r in got] == [946744908, 946744908, None, None, None, None]
    assert got[2][1] == dt.datetime(2000, 1, 1, 16, 41, 48, 500000)
    assert got[5][1] is None


NORMALIZED = [
    ("¡Hola!", ["hola"]),
    ("Don't", ["don't"]),
    ("R2-D2,", ["r2-d2"]),
    ('"12"', ["12"]),
    ("_a_", ["a"]),
    ("(3.5%)", ["3.5"]),
    ("x²", ["x"]),
    ("café", ["cafe"]),
    ("...", []),
    ("İstanbul ΟΔΟΣ.", ["i̇stanbul", "οδος"]),
    ("a\u000bb c d\te", ["a\u000bb", "c d", "e"]),
]


@pytest.mark.parametrize("text,words", NORMALIZED)
def test_normalized_words(spark, text, words):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalized_words(F.col("t"))).first()[0] == words


def test_tokens_keep_vertical_tab_and_no_break_space(spark):
    df = spark.createDataFrame([("a\u000bb\fc d\r\ne",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["a\u000bb", "c d", "e"]


FIELDS = [
    ('"1" "PILOT ONE" "Ready, tower."', 1, "PILOT ONE"),
    ('"1" "PILOT ONE" "Ready, tower."', -1, '"1" "PILOT ONE" "Ready, tower."'),
    ('"1" "PILOT ONE" "Ready, tower."', 3, '"1" "PILOT ONE" "Ready, tower."'),
    ('"2" "B" "say "go" now"', 2, '"say'),
    ('"2" "B" "say "go" now"', 3, 'go" now'),
    ('"3" "C" ""', 2, ""),
    (' "a"', 0, ""),
    ("no quotes here", 0, "no quotes here"),
    ('"', 0, '"'),
]


@pytest.mark.parametrize("line,index,field", FIELDS)
def test_select_field(spark, line, index, field):
    df = spark.createDataFrame([(line,)], "t string")
    assert df.select(select_field(F.col("t"), index)).first()[0] == field


REPAIRS = [
    ("a,(b,c),d", "a,(b c),d"),
    ("a,(b,(c,d),e),f", "a,(b,(c d),e),f"),
    ("a,(b,c", "a,(b,c"),
    ('a,"b,c",d', 'a,"b,c",d'),
    ("", ""),
    ("((,)),(,", "(( )),(,"),
]


def test_repair_delimiters(spark):
    df = spark.createDataFrame([(a,) for a, _ in REPAIRS], "t string")
    got = [r[0] for r in df.select(repair_delimiters(F.col("t"))).collect()]
    assert got == [b for _, b in REPAIRS]


def test_keyed_sample_is_stable_and_near_fraction(spark):
    keys = spark.range(0, 200000).select(F.col("id").cast("string").alias("k"))
    kept = keys.filter(keyed_sample_condition(F.col("k"), 0.01, 3))
    again = keys.repartition(13).filter(keyed_sample_condition(F.col("k"), 0.01, 3))
    n = kept.count()
    assert 1700 < n < 2300
    assert kept.exceptAll(again).count() == 0


def test_a_trailing_line_break_or_too_many_digits_is_no_value(spark):
    from nightlog.functions.numeric import decimal_double, decimal_float
    from nightlog.functions.times import iso_date

    df = spark.createDataFrame([("2004-01-01\r", "1\n", "9" * 51)], "d string, n string, big string")
    row = df.select(iso_date(F.col("d")), decimal_double(F.col("n")), decimal_float(F.col("big")), decimal_double(F.col("big")) > 1e50).first()
    assert tuple(row) == (None, None, None, True)
