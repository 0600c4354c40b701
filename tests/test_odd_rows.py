"""The science ETL on hand-made odd log rows (all values made up for the test)."""

from nightlog.operators.science import extract_science, to_galactic_rows
from nightlog.schemas import LOG_FIELDS


def _log(spark, rows):
    full = []
    for r in rows:
        rec = {f: None for f in LOG_FIELDS}
        rec.update(r)
        full.append(tuple(rec[f] for f in LOG_FIELDS))
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in LOG_FIELDS))


BASE = {"category": "SCIENCE", "obs_type": "OBJECT", "instrument": "CAM", "exposition_time": "12.5"}


def test_science_filter_time_and_parts(spark):
    rows = [
        {**BASE, "template_start": "2001-01-01T00:00:00", "right_ascension": "01:02:03.5",
         "declination": "-00:30:00.0"},
        {**BASE, "category": " SCIENCE", "template_start": "2001-01-01T00:00:00"},  # blank: not science
        {**BASE, "obs_type": "object", "template_start": "2001-01-01T00:00:00"},  # case: not science
        {**BASE, "template_start": "2001-01-01T00:00:00.5"},  # fraction: dropped
        {**BASE, "template_start": "2001-01-01 00:00:01", "exposition_time": "n/a", "declination": "12:30"},
        {**BASE, "template_start": "unknown"},
        {**BASE, "template_start": None},
        {**BASE, "template_start": "2001-01-01T00:00:02", "exposition_time": "-1"},
    ]
    got = sorted((tuple(r) for r in extract_science(_log(spark, rows)).collect()), key=lambda r: r[-1])
    assert got == [
        ("01", "02", "03.5", "-00", "30", "00.0", "CAM", 12.5, 978307200),
        (None, None, None, "12", "30", None, "CAM", None, 978307201),
        (None, None, None, None, None, None, "CAM", -1.0, 978307202),
    ]


def test_unusable_angles_null_both_galactic_angles(spark):
    rows = [
        {**BASE, "template_start": "2001-01-01T00:00:00", "right_ascension": "NaN", "declination": "+10:00:00"},
        {**BASE, "template_start": "2001-01-01T00:00:00", "right_ascension": "10:00:00", "declination": "12:30"},
        {**BASE, "template_start": "2001-01-01T00:00:00", "right_ascension": " 10:00:00", "declination": "+10:00:00"},
    ]
    got = [(r["gal_ra"], r["gal_dec"]) for r in to_galactic_rows(extract_science(_log(spark, rows))).collect()]
    assert got[0] == (None, None) and got[1] == (None, None)
    assert got[2][0] is not None and got[2][1] is not None
