"""Approximate jobs against exact answers computed by brute force."""

import math

import duckdb

from nightlog.plans import log, text
from nightlog.plans.text_sql import WORD_COUNT_NORMALIZED


def _con(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations AS SELECT * FROM '{data_dir}/observations.parquet'")
    con.execute(f"CREATE VIEW script_lines AS SELECT * FROM '{data_dir}/script_lines.parquet'")
    return con


def test_distinct_estimates_within_five_percent(spark, small_dir):
    got = {r["column_name"]: r["approx_distinct"] for r in log.approx_distinct_profile(spark, small_dir).collect()}
    con = _con(small_dir)
    cols = [r[0] for r in con.execute("DESCRIBE observations").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FROM observations').fetchall()[0][0]
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


def test_seeing_quantiles_have_ranks_within_one_percent(spark, small_dir):
    rows = log.approx_seeing_quantiles(spark, small_dir).collect()
    hours = [r["hour"] for r in rows]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))
    con = _con(small_dir)
    values = con.execute(
        """SELECT CAST(hour(TRY_CAST(replace(obs_timestamp, 'T', ' ') AS TIMESTAMP)) AS INTEGER) AS h,
                  TRY_CAST(trim(seeing, ' \t') AS DOUBLE) AS s
           FROM observations WHERE regexp_full_match(trim(seeing, ' \t'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"""
    ).fetchall()
    by_hour = {}
    for h, s in values:
        by_hour.setdefault(h, []).append(s)
    for r in rows:
        vals = sorted(by_hour.get(r["hour"], []))
        assert r["n"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_top_words_meet_the_error_bounds(spark, small_dir):
    got = {r["word"]: r["approx_count"] for r in text.approx_top_words(spark, small_dir).collect()}
    exact = dict(_con(small_dir).execute(WORD_COUNT_NORMALIZED).fetchall())
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    assert len(got) == 100
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total
        assert exact[w] >= c100 - 0.002 * total


def test_seeing_trend_counts_and_median_ranks(spark, small_dir):
    from nightlog.plans.log_sql import SEEING_TREND_BY_INSTRUMENT_COUNTS
    from tests.conftest import sql_rows

    rows = log.seeing_trend_by_instrument(spark, small_dir).collect()
    got = sorted(((r["instrument"], r["month"], r["frames"]) for r in rows), key=str)
    assert got == sorted(sql_rows(small_dir, SEEING_TREND_BY_INSTRUMENT_COUNTS), key=str)
    assert all(r["median_seeing"] <= r["p90_seeing"] for r in rows)
