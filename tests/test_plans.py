"""Physical plan shape: map-only jobs have no exchange, scans read only the
columns they need with the science filter pushed down, no Python evaluation
in batch jobs, one scan for the value profile."""

from nightlog.operators import staging, text
from nightlog.plans import log, sky
from nightlog.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sky_grid_has_one_shuffle_and_partial_aggregation(spark, small_dir):
    plan = _plan(sky.sky_grid_literal(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange RoundRobinPartitioning") <= 1
    assert "partial_count" in plan and "partial_sum" in plan


def test_line_jobs_are_map_only(spark, small_dir):
    lines = read_table(spark, small_dir, "script_lines")
    raw = read_table(spark, small_dir, "obs_csv_lines")
    for df in (text.select_fields(lines, 1), staging.repair(raw), staging.stage_positional(raw)):
        assert "Exchange" not in _plan(df)


def test_profile_scans_once(spark, small_dir):
    staged = staging.stage_positional(staging.repair(read_table(spark, small_dir, "obs_csv_lines")))
    plan = _plan(staging.profile_values(staged, [f"parametro_{i}" for i in range(33)]))
    assert plan.count("FileScan parquet") == 1


def test_no_python_in_batch_jobs(spark, small_dir):
    for job in (sky.sky_grid_literal, sky.monday_weeks, log.typed_observations, log.dedupe_observations):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_speakers_is_a_top_k(spark, small_dir):
    plan = _plan(text.top_speakers(read_table(spark, small_dir, "dialogs"), 12))
    assert "TakeOrderedAndProject" in plan
