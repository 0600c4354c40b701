"""Observation log jobs against their expected-result SQL."""

import pytest

from nightlog.plans import log, log_sql
from tests.conftest import assert_same, rows_of

CASES = [
    ("count_by_mode", log.count_by_mode, log_sql.COUNT_BY_MODE),
    ("avg_declination", log.avg_declination, log_sql.AVG_DECLINATION),
    ("seeing_by_hour", log.seeing_by_hour, log_sql.SEEING_BY_HOUR),
    ("drop_incomplete", log.drop_incomplete, log_sql.DROP_INCOMPLETE),
    ("release_schedule", log.release_schedule, log_sql.RELEASE_SCHEDULE),
    ("coordinate_parse_report", log.coordinate_parse_report, log_sql.COORDINATE_PARSE_REPORT),
    ("instrument_weekly_exposure", log.instrument_weekly_exposure, log_sql.INSTRUMENT_WEEKLY_EXPOSURE),
    ("program_exposure_summary", log.program_exposure_summary, log_sql.PROGRAM_EXPOSURE_SUMMARY),
    ("instrument_downtime_nights", log.instrument_downtime_nights, log_sql.INSTRUMENT_DOWNTIME_NIGHTS),
    ("nightly_instrument_log", log.nightly_instrument_log, log_sql.NIGHTLY_INSTRUMENT_LOG),
    ("investigator_programs", log.investigator_programs, log_sql.INVESTIGATOR_PROGRAMS),
    ("top_targets_by_exposure", log.top_targets_by_exposure, log_sql.TOP_TARGETS_BY_EXPOSURE),
    ("corrected_frames", log.corrected_frames, log_sql.CORRECTED_FRAMES),
    ("late_arrivals_report", log.late_arrivals_report, log_sql.LATE_ARRIVALS_REPORT),
    ("dedupe_observations", log.dedupe_observations, log_sql.DEDUPE_OBSERVATIONS),
    ("seeded_sample", log.seeded_sample, log_sql.SEEDED_SAMPLE),
    ("typed_observations", log.typed_observations, log_sql.TYPED_OBSERVATIONS),
    ("observation_validation", log.observation_validation, log_sql.OBSERVATION_VALIDATION),
    ("observations_upsert", log.observations_upsert, log_sql.OBSERVATIONS_UPSERT),
    ("target_filter_coverage", log.target_filter_coverage, log_sql.TARGET_FILTER_COVERAGE),
    ("frame_change_log", log.frame_change_log, log_sql.FRAME_CHANGE_LOG),
    ("observing_blocks", log.observing_blocks, log_sql.OBSERVING_BLOCKS),
    ("calibration_matching", log.calibration_matching, log_sql.CALIBRATION_MATCHING),
    ("target_crossmatch", log.target_crossmatch, log_sql.TARGET_CROSSMATCH),
    ("program_overlaps", log.program_overlaps, log_sql.PROGRAM_OVERLAPS),
    ("night_time_use", log.night_time_use, log_sql.NIGHT_TIME_USE),
    ("program_catalogue", log.program_catalogue, log_sql.PROGRAM_CATALOGUE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, places=5)


def test_upsert_resumes_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    from nightlog.operators.log_summaries import current_records
    from nightlog.operators.upsert import taken_in, upsert_shards
    from nightlog.sinks.snapshots import SnapshotTable
    from nightlog.sources.tables import read_table
    from tests.conftest import rows_of

    obs = read_table(spark, small_dir, "observations")
    root = str(tmp_path / "frames")
    upsert_shards(spark, obs, root, list(range(8)))
    with monkeypatch.context() as stopped:  # the new folders are written, but never listed
        stopped.delattr(SnapshotTable, "commit")
        with pytest.raises(AttributeError):
            upsert_shards(spark, obs, root)
    assert taken_in(spark, root) == list(range(8))
    assert rows_of(upsert_shards(spark, obs, root, [7])) == rows_of(current_records(obs.where("shard < 8")))
    assert rows_of(upsert_shards(spark, obs, root)) == rows_of(current_records(obs))
    assert taken_in(spark, root) == list(range(20))


def test_two_writers_cannot_both_change_a_snapshot(spark, tmp_path):
    from nightlog.sinks.snapshots import SnapshotTable

    table = SnapshotTable(spark, str(tmp_path))
    before = table.latest()
    table.commit(before, {}, {"by": "first"})
    with pytest.raises(RuntimeError):
        table.commit(before, {}, {"by": "second"})
    assert table.latest().notes == {"by": "first"}


def test_current_record_tie_rules(spark):
    import datetime as dt

    from nightlog.operators.log_summaries import current_records
    from nightlog.schemas import LOG_FIELDS

    t1, t2 = dt.datetime(2005, 1, 1, 0, 0), dt.datetime(2005, 1, 2, 0, 0)

    def rec(dataset_id, shard, at, obj, seeing):
        # made-up records: only the fields the rule compares differ
        row = {f: None for f in LOG_FIELDS}
        row.update(dataset_id=dataset_id, object=obj, seeing=seeing)
        return (*[row[f] for f in LOG_FIELDS], shard, at)

    rows = [
        rec("a", 1, t1, "X", "0.5"),
        rec("a", 0, t2, "X", "0.6"),  # latest arrival wins
        rec("b", 1, t1, "X", "0.5"),
        rec("b", 2, t1, "X", "0.4"),  # same arrival: larger shard wins
        rec("c", 3, t1, "X", None),
        rec("c", 3, t1, "X", "0.1"),  # same arrival and shard: greatest fields, null lowest
        rec("d", 3, t1, None, "0.9"),
        rec("d", 3, t1, "A", "0.1"),  # the first differing field decides
    ]
    schema = ", ".join(f"{f} string" for f in LOG_FIELDS) + ", shard long, ingested_at timestamp"
    current = current_records(spark.createDataFrame(rows, schema)).collect()
    got = {r["dataset_id"]: (r["shard"], r["seeing"]) for r in current}
    assert got == {"a": (0, "0.6"), "b": (2, "0.4"), "c": (3, "0.1"), "d": (3, "0.1")}


def test_investigator_names_on_odd_lists(spark):
    from nightlog.operators.log_summaries import investigator_programs

    # made-up investigator lists: repeats in one row, tabs, empty names, nulls
    rows = [
        ("P1", "A. Smith; B. Jones"),
        ("P1", "A. Smith;A. Smith; \tC. Wu\t;"),
        ("P2", "  A. Smith  ; ;"),
        (None, "B. Jones"),
        ("P3", None),
    ]
    df = spark.createDataFrame(rows, "program_id string, investigators string")
    got = {r["investigator"]: (r["programs"], r["frames"]) for r in investigator_programs(df).collect()}
    assert got == {"A. Smith": (2, 3), "B. Jones": (1, 2), "C. Wu": (1, 1)}


def test_validation_reports_the_first_failed_check(spark):
    from nightlog.operators.log_summaries import validate
    from nightlog.schemas import LOG_FIELDS

    def rec(**kw):
        # made-up record: a valid science frame unless a field is overridden
        row = {f: None for f in LOG_FIELDS}
        row.update(
            obs_timestamp="2004-02-01T01:02:03.5",
            template_start="2004-02-01T01:00:00",
            exposition_time="10.0",
            category="SCIENCE",
            obs_type="OBJECT",
            right_ascension="01:00:00",
            declination="-05:00:00",
        )
        row.update(kw)
        return tuple(row[f] for f in LOG_FIELDS)

    rows = [
        rec(),
        rec(obs_timestamp=None, template_start="unknown"),
        rec(template_start="2004-02-01 01:00:00.5", exposition_time="n/a"),
        rec(exposition_time="-1"),
        rec(declination="12:30"),
        rec(declination="12:30", category="CALIB"),
        rec(exposition_time=" 0 "),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in LOG_FIELDS))
    got = [(r["status"], r["reason"]) for r in validate(df).collect()]
    assert got == [
        ("valid", None),
        ("quarantined", "bad_obs_timestamp"),
        ("quarantined", "bad_template_start"),
        ("quarantined", "bad_exposure"),
        ("quarantined", "bad_coordinates"),
        ("valid", None),
        ("valid", None),
    ]


def test_late_arrivals_boundary(spark):
    import datetime as dt

    from nightlog.operators.log_summaries import late_arrivals_report

    # made-up deliveries: exactly 30 days is not late, a second more is
    taken = "2004-03-01T00:00:00.000"
    base = dt.datetime(2004, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (taken, 1, base + dt.timedelta(days=30)),
        (taken, 1, base + dt.timedelta(days=30, seconds=1)),
        ("not a time", 1, base),
        (None, 2, base),
    ]
    df = spark.createDataFrame(rows, "obs_timestamp string, shard long, ingested_at timestamp")
    got = {r["shard"]: tuple(r)[1:] for r in late_arrivals_report(df).collect()}
    assert got[1][:3] == (3, 1, 1)
    assert abs(got[1][3] - (30 + 1 / 86400)) < 1e-9
    assert got[2] == (1, 1, 0, None)


def test_nights_run_from_noon_to_noon_utc(spark):
    import datetime as dt

    from nightlog.operators.log_summaries import nightly_instrument_log

    # made-up frames around the noon boundary, and one without a usable time
    rows = [
        ("2004-01-02T11:59:59", "CAM", "SCIENCE", "OBJECT", "1.0"),
        ("2004-01-02 12:00:00", "CAM", "CALIB", "BIAS", "n/a"),
        ("2004-01-02T23:00:00.25", "CAM", "SCIENCE", "OBJECT", "3.0"),
        ("2004-01-02", "CAM", "SCIENCE", "OBJECT", "5.0"),
    ]
    schema = "obs_timestamp string, instrument string, category string, obs_type string, seeing string"
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in nightly_instrument_log(df).collect())
    assert got == [(dt.date(2004, 1, 1), "CAM", 1, 1, 1.0), (dt.date(2004, 1, 2), "CAM", 2, 1, 3.0)]


def test_release_months_and_science_hours(spark):
    import datetime as dt

    from nightlog.operators.log_summaries import release_schedule

    # made-up frames: odd release dates form the null month
    rows = [
        ("2005-03-31", "SCIENCE", "OBJECT", "3600"),
        ("2005-03-01", "SCIENCE", "OBJECT", "n/a"),
        ("2005-03-15", "CALIB", "BIAS", "7200"),
        ("2005-3-15", "SCIENCE", "OBJECT", "1800"),
        (None, "SCIENCE", "OBJECT", "1800"),
        ("2005-02-30", "CALIB", "BIAS", "10"),
    ]
    df = spark.createDataFrame(rows, "release_date string, category string, obs_type string, exposition_time string")
    got = {r["month"]: (r["frames"], r["science_hours"]) for r in release_schedule(df).collect()}
    assert got == {dt.date(2005, 3, 1): (3, 1.0), None: (3, 1.0)}


def test_coordinate_statuses_on_odd_angles(spark):
    from nightlog.operators.log_summaries import coordinate_parse_report

    # made-up science rows with each kind of coordinate problem
    rows = [
        ("CAM", "01:02:03", "+01:02:03"),
        ("CAM", "NaN", None),
        ("CAM", "12:30", " -00:30:00 "),
        ("CAM", "1:2:x", "1:2:3:4"),
        (None, "24:00:00.00", "-0:0:0"),
    ]
    df = spark.createDataFrame(
        [(i, r, d, "SCIENCE", "OBJECT") for i, r, d in rows],
        "instrument string, right_ascension string, declination string, category string, obs_type string",
    )
    report = coordinate_parse_report(df).collect()
    got = sorted((r["instrument"] or "", r["ra_status"], r["dec_status"], r["rows"]) for r in report)
    assert got == [
        ("", "ok", "ok", 1),
        ("CAM", "number", "parts", 1),
        ("CAM", "ok", "ok", 1),
        ("CAM", "parts", "null", 1),
        ("CAM", "parts", "ok", 1),
    ]


def test_a_late_shard_rewrites_only_its_buckets(spark, small_dir, tmp_path):
    from nightlog.operators.log_summaries import current_records
    from nightlog.operators.upsert import upsert_shards
    from nightlog.sinks.snapshots import SnapshotTable
    from nightlog.sources.tables import read_table

    root = str(tmp_path / "t")
    late = read_table(spark, small_dir, "observations").where("shard = 2").orderBy("dataset_id", "ingested_at").limit(3)
    obs = read_table(spark, small_dir, "observations").where("shard IN (0, 1, 3)").unionByName(late)
    upsert_shards(spark, obs, root, [0, 3], buckets=64)
    before = SnapshotTable(spark, root).latest().folders
    upsert_shards(spark, obs, root, [2])
    after = SnapshotTable(spark, root).latest().folders
    assert 1 <= sum(before.get(b) != folder for b, folder in after.items()) <= 3
    merged = upsert_shards(spark, obs, root)
    assert dict(merged.dtypes)["shard"] == "bigint"
    assert rows_of(merged) == rows_of(current_records(obs))
