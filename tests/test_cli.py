"""The command-line runner resolves jobs and writes their results."""

import pytest

from nightlog.__main__ import main, parameter, resolve
from nightlog.plans import sky


def test_resolves_plan_functions():
    assert resolve("sky.sky_grid") is sky.sky_grid
    with pytest.raises(SystemExit):
        resolve("sky.no_such_job")
    with pytest.raises(SystemExit):
        resolve("sky_grid")


def test_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["log.count_by_mode", small_dir, "--output", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["obs_nature", "observation_count"]
    assert back.groupBy().sum("observation_count").first()[0] == spark.read.parquet(
        f"{small_dir}/observations.parquet"
    ).count()


def test_passes_parameters_to_the_job(spark, small_dir, tmp_path):
    assert [parameter(x) for x in ("n=3", "stem=a=b", "week=None")] == [("n", 3), ("stem", "a=b"), ("week", None)]
    out = str(tmp_path / "preview")
    assert main(["sky.preview", small_dir, "--output", out, "--set", "n=3"]) == 0
    assert spark.read.parquet(out).count() == 3
