"""Deliveries, program blocks, calibrations and positions on hand-made frames."""

import datetime as dt

from nightlog.operators import frame_history
from nightlog.operators.crossmatch import crossmatch
from nightlog.schemas import LOG_FIELDS


def _log(spark, *records):
    """Made-up log records: fields that are not given are null."""
    at = dt.datetime(2005, 1, 1)
    rows = [(*[r.get(f) for f in LOG_FIELDS], r.get("shard", 0), at + dt.timedelta(days=r.get("day", 0))) for r in records]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in LOG_FIELDS) + ", shard long, ingested_at timestamp")


def test_changes_tell_null_from_empty_and_list_reverts(spark):
    log = _log(
        spark,
        dict(dataset_id="a", seeing=None),
        dict(dataset_id="a", seeing=None),
        dict(dataset_id="a", seeing="", day=1, shard=1),
        dict(dataset_id="a", seeing=None, day=2, shard=2),
        dict(dataset_id="b", seeing="1"),
    )
    got = sorted((r["shard"], r["field"], r["old_value"], r["new_value"]) for r in frame_history.frame_change_log(log).collect())
    assert got == [(1, "seeing", None, ""), (2, "seeing", "", None)]


def test_blocks_keep_null_programs_apart(spark):
    frames = [("02:00:00", None), ("03:00:00.5", None), ("03:00:01", "P"), ("04:00:00", None)]
    log = _log(spark, *(dict(dataset_id=str(i), instrument="CAM", program_id=p, obs_timestamp=f"2005-04-03T{t}") for i, (t, p) in enumerate(frames)))
    got = sorted((r["block"], r["program_id"], r["frames"], r["gap_before_s"]) for r in frame_history.observing_blocks(log).collect())
    assert got == [(1, None, 2, None), (2, "P", 1, 0.5), (3, None, 1, 3599.0)]


def test_calibrations_from_other_days_and_ties(spark):
    science = dict(instrument="CAM", category="SCIENCE", obs_type="OBJECT", filter="V")
    bias = dict(instrument="CAM", category="CALIB", obs_type="BIAS")
    flat = dict(instrument="CAM", category="CALIB", obs_type="FLAT")
    log = _log(
        spark,
        dict(science, dataset_id="s", obs_timestamp="2005-01-10T12:00:00"),
        dict(bias, dataset_id="b2", obs_timestamp="2005-01-10T11:00:00"),
        dict(bias, dataset_id="b1", obs_timestamp="2005-01-10 11:00:00"),
        dict(bias, dataset_id="b0", obs_timestamp="2005-01-10T13:00:00"),
        dict(flat, dataset_id="f0", obs_timestamp="2005-01-10T12:00:00", filter="B"),
        dict(flat, dataset_id="f1", obs_timestamp="2005-01-01T12:00:00", filter="V"),
        dict(flat, dataset_id="f2", obs_timestamp="2005-01-12T12:00:00", filter="V"),
    )
    got = {r["calib_type"]: (r["calib_id"], r["gap_seconds"]) for r in frame_history.match_calibrations(log).collect()}
    assert got == {"BIAS": ("b1", 3600.0), "DARK": (None, None), "FLAT": ("f2", 172800.0), "LAMP": (None, None), "WAVE": (None, None)}


def test_positions_match_at_the_pole_and_across_ra_zero(spark):
    # made-up positions: across the pole, across right ascension 0, just out of reach
    frames = spark.createDataFrame([("pole", 180.0, 89.995), ("wrap", 359.995, 0.0), ("far", 0.03, 0.0)], "dataset_id string, ra double, dec double")
    targets = spark.createDataFrame([("p", 0.0, 89.995), ("w", 0.005, 0.0)], "target string, ra double, dec double")
    got = sorted(tuple(r) for r in crossmatch(targets, frames).collect())
    assert got == [("p", "pole", 36.0), ("w", "wrap", 36.0)]
