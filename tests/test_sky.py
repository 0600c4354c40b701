"""Sky jobs against their expected-result SQL, on the small and the odd data."""

import pytest

from nightlog.plans import sky, sky_sql
from tests.conftest import assert_same

CASES = [
    ("galactic_transform", sky.galactic_transform, sky_sql.GALACTIC_TRANSFORM),
    ("galactic_transform_literal", sky.galactic_transform_literal, sky_sql.GALACTIC_TRANSFORM_LITERAL),
    ("monday_weeks", sky.monday_weeks, sky_sql.MONDAY_WEEKS),
    ("monday_weeks_literal", sky.monday_weeks_literal, sky_sql.MONDAY_WEEKS_LITERAL),
    ("sky_grid", sky.sky_grid, sky_sql.SKY_GRID),
    ("sky_grid_literal", sky.sky_grid_literal, sky_sql.SKY_GRID_LITERAL),
    ("sky_grid_by_year", sky.sky_grid_by_year, sky_sql.SKY_GRID_BY_YEAR),
    ("parquet_roundtrip", sky.parquet_roundtrip, sky_sql.PARQUET_ROUNDTRIP),
    ("sampled_sky_grid", sky.sampled_sky_grid, sky_sql.SAMPLED_SKY_GRID),
    ("distinct_periods", sky.distinct_periods, sky_sql.DISTINCT_PERIODS),
    ("period_slice", sky.period_slice, sky_sql.PERIOD_SLICE),
    ("year_calendar_join", sky.year_calendar_join, sky_sql.YEAR_CALENDAR_JOIN),
    ("program_sky_footprint", sky.program_sky_footprint, sky_sql.PROGRAM_SKY_FOOTPRINT),
    ("preview", sky.preview, sky_sql.PREVIEW),
    ("stage_counts", sky.stage_counts, sky_sql.STAGE_COUNTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, places=5)
