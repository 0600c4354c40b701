"""Sky jobs: science exposure ETL, galactic conversion, weeks and sky grids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightlog.functions.sampling import keyed_sample_condition
from nightlog.operators.calendar import assign_weeks, distinct_periods as _distinct_periods
from nightlog.operators.calendar import join_year_calendar, period_filter, year_calendar
from nightlog.operators.science import extract_science, to_galactic_rows
from nightlog.operators.sky import program_footprint
from nightlog.operators.sky import sky_grid as _sky_grid
from nightlog.sinks.files import count_path, materialize, write_parquet_counted
from nightlog.sources.files import read_log_csv
from nightlog.sources.tables import read_table, run_folder, table_path

log = logging.getLogger(__name__)


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def galactic_rows(spark: SparkSession, data_dir: str, convention: str = "standard") -> DataFrame:
    return to_galactic_rows(extract_science(_observations(spark, data_dir)), convention)


def weekly_rows(spark: SparkSession, data_dir: str, convention: str = "standard") -> DataFrame:
    return assign_weeks(galactic_rows(spark, data_dir, convention), convention)


# -- science exposure dataset -------------------------------------------------


def run_science_etl(log_df: DataFrame, out_path: str) -> int:
    """Write the dated science exposures of a log to ``out_path`` (Parquet,
    replacing earlier output) and return the number of rows written."""
    written = write_parquet_counted(extract_science(log_df), out_path, "science_exposures")
    log.info("science exposures written: %d rows to %s", written, out_path)
    return written


def science_exposure_etl_csv(spark: SparkSession, shard_paths, out_path: str) -> DataFrame:
    """The ETL over CSV export shards: one multi-path scan with the explicit
    32-string schema, science filter, coordinate split, Parquet write (replacing
    earlier output, row count reported); returns the written dataset."""
    run_science_etl(read_log_csv(spark, shard_paths), out_path)
    return spark.read.parquet(out_path)


def galactic_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Science exposures of the log converted to galactic coordinates.

    The two steps hand over through files, as an archive would run them: the
    science exposure dataset is written, read back, converted and the galactic
    dataset written (each replacing earlier output) and returned.
    """
    folder = run_folder(spark, "galactic")
    run_science_etl(_observations(spark, data_dir), f"{folder}/science_exposures.parquet")
    science = spark.read.parquet(f"{folder}/science_exposures.parquet")
    write_parquet_counted(to_galactic_rows(science, "standard"), f"{folder}/galactic.parquet", "galactic")
    return spark.read.parquet(f"{folder}/galactic.parquet")


def galactic_transform_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Galactic coordinates with the literal angle arithmetic (hours used as
    degrees, minutes added to signed degrees)."""
    return galactic_rows(spark, data_dir, "literal")


def monday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_rows(spark, data_dir, "standard")


def monday_weeks_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_rows(spark, data_dir, "literal")


# -- sky grids -----------------------------------------------------------------


def sky_grid_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str, convention: str = "standard"
) -> tuple[str, dict[str, int]]:
    """The sky grid job in one plan: scan (7 of 34 columns, science filter
    pushed to Parquet), parse, rotate, bin, two-phase aggregate, write
    ``<out_dir>/observations.count.parquet``. Input and output row counts are
    measured during the write."""
    path = count_path(table_path(data_dir, "observations"), out_dir)
    seen_in = Observation("sky_grid_input")
    galactic = galactic_rows(spark, data_dir, convention).observe(seen_in, F.count(F.lit(1)).alias("rows"))
    out_rows = write_parquet_counted(_sky_grid(galactic, convention=convention), path, "sky_grid_output")
    counts = {"input_rows": int(seen_in.get["rows"]), "output_rows": out_rows}
    log.info("sky grid %s: %s", path, counts)
    return path, counts


def sky_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Science exposures and exposure seconds per 10x10 degree galactic cell
    and instrument (standard angles), written as ``observations.count.parquet``."""
    path, _ = sky_grid_to_parquet(spark, data_dir, run_folder(spark, "sky_grid"))
    return spark.read.parquet(path)


def sky_grid_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sky grid with literal angles narrowed to 32-bit floats before binning."""
    return _sky_grid(galactic_rows(spark, data_dir, "literal"), convention="literal")


def sky_grid_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard grid split by Monday-adjusted year."""
    return _sky_grid(weekly_rows(spark, data_dir, "standard"), by=["adjusted_year"])


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grid twice to the same ``.count.parquet`` path (the second
    write replaces the first) and read it back."""
    out_dir = run_folder(spark, "roundtrip")
    sky_grid_to_parquet(spark, data_dir, out_dir)
    path, _ = sky_grid_to_parquet(spark, data_dir, out_dir)
    return spark.read.parquet(path)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage of the sky grid job. Each stage is written, and its
    committed files are counted (from their footers, but for the usable coordinates),
    so a task that ran twice counts once."""
    folder = run_folder(spark, "stage_counts")
    observations = _observations(spark, data_dir)
    science = materialize(extract_science(observations), f"{folder}/science_exposures")
    galactic = materialize(to_galactic_rows(science, "standard"), f"{folder}/galactic")
    grid = materialize(_sky_grid(galactic), count_path(table_path(data_dir, "observations"), folder))
    stages = {
        "observations": observations,
        "science_exposures": science,
        "galactic": galactic,
        "galactic_usable": galactic.where("gal_ra IS NOT NULL"),
        "sky_grid": grid,
    }
    return spark.createDataFrame([(name, rows.count()) for name, rows in stages.items()], "stage string, rows bigint")


def sampled_sky_grid(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 3) -> DataFrame:
    """Estimate the standard grid from a keyed sample of the log: counts and
    exposure of the sample scaled by 1/fraction."""
    sample = _observations(spark, data_dir).filter(keyed_sample_condition(F.col("dataset_id"), fraction, seed))
    grid = _sky_grid(to_galactic_rows(extract_science(sample), "standard"))
    scale = 1.0 / fraction
    return grid.select(
        "gal_ra",
        "gal_dec",
        "instrument",
        F.col("observation_count").alias("sampled_count"),
        (F.col("observation_count") * scale).alias("estimated_count"),
        (F.col("total_exposition_time") * scale).alias("estimated_exposure"),
    )


# -- science exposure previews and periods -----------------------------------------


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` science exposures in a stated order (a top-n sort:
    each task keeps its best n, one task merges them)."""
    order = [
        "template_start_unix",
        "instrument",
        "ra_deg",
        "ra_min",
        "ra_sec",
        "dec_deg",
        "dec_min",
        "dec_sec",
        "exposition_time",
    ]
    science = extract_science(_observations(spark, data_dir))
    return science.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def _standard_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    science = extract_science(_observations(spark, data_dir))
    return assign_weeks(science.select("template_start_unix", "instrument", "exposition_time"))


def period_slice(spark: SparkSession, data_dir: str, year: int = 2004, week: int | None = None) -> DataFrame:
    """Science exposures of one adjusted year (or one year and week)."""
    return period_filter(_standard_periods(spark, data_dir), year, week)


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_periods(_standard_periods(spark, data_dir))


def year_calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each science exposure with its calendar year's first Monday, attached
    from a per-year calendar by a broadcast left join."""
    science = extract_science(_observations(spark, data_dir)).select("template_start_unix", "instrument")
    dated = assign_weeks(science, "standard").select("template_start_unix", "instrument", "obs_date")
    joined = join_year_calendar(dated, year_calendar(dated))
    return joined.select("template_start_unix", "instrument", "obs_date", "year", "first_monday")


def program_sky_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program and 10x10 degree galactic cell: science exposures, exposure
    seconds and first/last observing date."""

    return program_footprint(_observations(spark, data_dir))
