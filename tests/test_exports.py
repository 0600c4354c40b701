"""Exports: rows written, folder layout, period reads and reruns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from nightlog.plans import sky
from nightlog.sinks.files import write_named_archive


def test_named_archive_layout(spark, small_dir, tmp_path):
    rows = sky.weekly_rows(spark, small_dir, "literal")
    root = str(tmp_path / "archive")
    write_named_archive(spark, rows, root, "exp")
    write_named_archive(spark, rows, root, "exp")  # rerun: old copies moved aside
    years = sorted(os.path.basename(p) for p in glob.glob(f"{root}/[0-9]*"))
    expected_years = sorted(str(r[0]) for r in rows.select("adjusted_year").distinct().collect())
    assert years == expected_years
    y = expected_years[1]
    yearly = spark.read.parquet(f"{root}/{y}/exp_{y}.parquet")
    assert "week" not in yearly.columns
    assert yearly.count() == rows.filter(F.col("adjusted_year") == int(y)).count()
    weekly = spark.read.parquet(f"{root}/*/weeks/exp_*.parquet")
    assert weekly.count() == rows.count()
    assert weekly.filter("week <> adjusted_week").count() == 0
    # rows that have changed their week leave the old one
    moved = rows.withColumns({"adjusted_year": F.lit(2030), "adjusted_week": F.lit(1).cast("long")})
    write_named_archive(spark, moved, root, "exp")
    weekly = spark.read.parquet(f"{root}/*/weeks/exp_*.parquet")
    assert weekly.count() == rows.count() and weekly.where("adjusted_year <> 2030").count() == 0
