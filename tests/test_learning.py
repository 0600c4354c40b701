"""Pointing groups against a brute-force union-find, k-means regions and the
set-up classifier's holdout quality."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from nightlog.plans import log
from nightlog.plans.log_sql import _dec_standard, _ra_standard


def _brute_force_groups(points, limit_deg):
    n = len(points)
    ra = np.radians([p[2] for p in points])
    de = np.radians([p[3] for p in points])
    v = np.stack([np.cos(de) * np.cos(ra), np.cos(de) * np.sin(ra), np.sin(de)], 1)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            chord = np.linalg.norm(v[i] - v[j])
            if math.degrees(2 * math.asin(min(1.0, chord / 2))) <= limit_deg:
                parent[find(i)] = find(j)
    comps = {}
    for i in range(n):
        comps.setdefault(find(i), []).append(i)
    return sorted((points[i][0], min(points[k][0] for k in m), len(m)) for m in comps.values() for i in m)


def test_pointings_match_brute_force_on_odd_rows(spark, odd_dir):
    con = duckdb.connect()
    pts = con.execute(
        f"""SELECT dataset_id, ingested_at, ra, de FROM (
          SELECT dataset_id, ingested_at, {_ra_standard('right_ascension')} AS ra,
                 {_dec_standard('declination')} AS de
          FROM '{odd_dir}/observations.parquet' WHERE category = 'SCIENCE' AND obs_type = 'OBJECT'
        ) WHERE ra IS NOT NULL AND de IS NOT NULL"""
    ).fetchall()
    got = sorted((r[0], r[2], r[3]) for r in log.pointing_groups(spark, odd_dir).collect())
    assert got == _brute_force_groups(pts, 60 / 3600)


def test_pointing_summary_agrees_with_groups(spark, small_dir):
    summary = log.pointing_summary(spark, small_dir)
    groups = log.pointing_groups(spark, small_dir)
    sizes = {r["group_id"]: r["group_size"] for r in groups.select("group_id", "group_size").distinct().collect()}
    rows = summary.collect()
    assert {r["group_id"]: r["frames"] for r in rows} == sizes
    assert all(0 <= r["centre_ra"] < 360 and -90 <= r["centre_dec"] <= 90 for r in rows)
    assert all(r["first_night"] <= r["last_night"] for r in rows if r["first_night"] is not None)
