"""Observation log jobs: typing, summaries, quality reports, deduplication,
validation and the shard-by-shard upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightlog.functions.angles import declination_degrees, right_ascension_degrees
from nightlog.functions.numeric import decimal_double
from nightlog.functions.sampling import keyed_sample_condition
from nightlog.functions.times import timestamp_ntz_flexible
from nightlog.operators import frame_history
from nightlog.operators import log_summaries as ops
from nightlog.operators.crossmatch import crossmatch
from nightlog.operators.learning import impute_obs_nature, sky_regions
from nightlog.operators.pointing import pointing_groups as groups
from nightlog.operators.pointing import pointing_summary as summary
from nightlog.operators.programs import program_catalogue as catalogue_of
from nightlog.operators.programs import program_overlaps as overlaps_of
from nightlog.operators.programs import PROGRAM_FIELDS, program_exceptions, rebuild_records
from nightlog.operators.science import is_science
from nightlog.operators.upsert import upsert_shards
from nightlog.sinks.files import materialize
from nightlog.sources.tables import read_table, run_folder

logger = logging.getLogger(__name__)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.type_observations(_log(spark, data_dir))


def count_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_by_mode(_log(spark, data_dir))


def avg_declination(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_declination(_log(spark, data_dir))


def seeing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seeing_by_hour(_log(spark, data_dir))


def approx_seeing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seeing_quantiles(_log(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_incomplete(_log(spark, data_dir))


def release_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.release_schedule(_log(spark, data_dir))


def coordinate_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coordinate_parse_report(_log(spark, data_dir))


def instrument_weekly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.instrument_weekly_exposure(_log(spark, data_dir))


def program_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.program_exposure_summary(_log(spark, data_dir))


def instrument_downtime_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.instrument_downtime_nights(_log(spark, data_dir))


def nightly_instrument_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.nightly_instrument_log(_log(spark, data_dir))


def investigator_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.investigator_programs(_log(spark, data_dir))


def top_targets_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_targets_by_exposure(_log(spark, data_dir))


def corrected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.corrected_frames(_log(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_arrivals_report(_log(spark, data_dir))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_records(_log(spark, data_dir))


def seeded_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 3, key: str = "dataset_id"
) -> DataFrame:
    """Rows whose key falls in the keyed MD5 sample (layout independent)."""
    return _log(spark, data_dir).filter(keyed_sample_condition(F.col(key), fraction, seed))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_profile(_log(spark, data_dir))


def write_validated(log_df: DataFrame, path: str) -> dict[str, int]:
    """Validate every record and write it in one pass, split by status into
    ``<path>/status=valid`` (the clean table) and ``<path>/status=quarantined``
    (with its reason). Returns the count per reason, measured by the write."""
    validated = ops.validate(log_df)
    seen = Observation("validation")
    counts = [F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")] + [
        F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in ops.VALIDATION_REASONS
    ]
    validated.observe(seen, *counts).write.mode("overwrite").partitionBy("status").parquet(path)
    result = {k: int(v) for k, v in seen.get.items()}
    logger.info("validation of %s: %s", path, result)
    return result


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its status and first failed check; valid records land in
    the clean table and the rest in the quarantine table."""
    path = f"{run_folder(spark, 'validation')}/validated"
    write_validated(_log(spark, data_dir), path)
    return spark.read.parquet(path).select("dataset_id", "shard", "ingested_at", "status", "reason")


def observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log shard by shard into a frame table keyed by dataset_id."""
    return upsert_shards(spark, _log(spark, data_dir), run_folder(spark, "frames"))


def pointing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Science frames grouped into pointings: connected sets of frames within
    one arcminute of each other (standard angles, unusable angles left out)."""

    return groups(_usable_science_frames(spark, data_dir), run_folder(spark, "pointing_groups"))


def _usable_science_frames(spark: SparkSession, data_dir: str) -> DataFrame:

    return (
        _log(spark, data_dir)
        .filter(is_science())
        .select(
            "dataset_id",
            "ingested_at",
            right_ascension_degrees(F.col("right_ascension")).alias("ra"),
            declination_degrees(F.col("declination")).alias("dec"),
        )
        .filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    )


def sky_clusters_kmeans(spark: SparkSession, data_dir: str, k: int = 12, weight: str | None = None) -> DataFrame:
    """Pointings clustered into ``k`` sky regions for survey planning; each counts once,
    or by a column of ``pointing_summary``, such as ``frames``."""
    return sky_regions(pointing_summary(spark, data_dir), run_folder(spark, "sky_regions"), k, weight)


def obs_nature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted observing technique of the rows that lack one; the holdout
    accuracy and the majority baseline are logged."""

    predictions, _ = impute_obs_nature(_log(spark, data_dir), run_folder(spark, "obs_nature_imputation"))
    return predictions


def seeing_trend_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seeing_trend_by_instrument(_log(spark, data_dir))


def pointing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pointing (connected frames within one arcminute): frames,
    instruments, first and last night, science exposure and centre."""

    frames = (
        _log(spark, data_dir)
        .filter(is_science())
        .select(
            "dataset_id",
            "ingested_at",
            "instrument",
            right_ascension_degrees(F.col("right_ascension")).alias("ra"),
            declination_degrees(F.col("declination")).alias("dec"),
            F.to_date(timestamp_ntz_flexible(F.col("obs_timestamp")) - F.expr("INTERVAL 12 HOURS")).alias("night"),
            decimal_double(F.col("exposition_time")).alias("exposure"),
        )
        .filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    )
    folder = run_folder(spark, "pointing_summary")
    kept = ["ra", "dec", "instrument", "night", "exposure"]
    return summary(groups(frames, f"{folder}/work", keep=kept))


def target_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.target_filter_coverage(_log(spark, data_dir))


def frame_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that a re-delivery changed, with its old and new value."""
    return frame_history.frame_change_log(_log(spark, data_dir))


def observing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of consecutive frames of one program, per instrument and night."""
    return frame_history.observing_blocks(_log(spark, data_dir))


def calibration_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest suitable calibration frame of every type for each science frame."""
    return frame_history.match_calibrations(_log(spark, data_dir))


def _science_positions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``dataset_id``, ``columns`` and the position of science frames with usable angles."""
    ra, dec = right_ascension_degrees(F.col("right_ascension")), declination_degrees(F.col("declination"))
    frames = ops.current_records(_log(spark, data_dir)).where(is_science())
    return frames.select("dataset_id", *columns, ra.alias("ra"), dec.alias("dec")).where("ra IS NOT NULL AND dec IS NOT NULL")


def target_crossmatch(spark: SparkSession, data_dir: str, catalogue: DataFrame | None = None) -> DataFrame:
    """Science frames within an arcminute of each target of ``catalogue`` (``target``,
    ``ra``, ``dec`` in degrees). By default the targets are the log's own, each at
    the position of its frame with the least id."""
    frames = _science_positions(spark, data_dir, "obs_name")
    frames = materialize(frames, f"{run_folder(spark, 'target_crossmatch')}/frames")
    if catalogue is None:
        first = F.min_by(F.struct("ra", "dec"), "dataset_id").alias("first")
        catalogue = frames.where("obs_name IS NOT NULL").groupBy(F.col("obs_name").alias("target")).agg(first).select("target", "first.*")
    return crossmatch(catalogue, frames)


def night_time_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-shutter time, longest pause and overlapping frames per instrument and night."""
    return frame_history.night_time_use(_log(spark, data_dir))


def store_by_program(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Store the current record of every frame without the texts that its program repeats.
    Writes under ``folder``:

    * ``catalogue``: one row per program, which is returned
    * ``frames``: the records without the fields that describe the program
    * ``exceptions``: these fields for frames that differ from the catalogue

    Stops if the records rebuilt from the three differ from the log's.
    """
    records = materialize(ops.current_records(log), f"{folder}/records")
    catalogue = materialize(catalogue_of(records), f"{folder}/catalogue")
    frames = materialize(records.drop(*PROGRAM_FIELDS), f"{folder}/frames")
    exceptions = materialize(program_exceptions(records, catalogue), f"{folder}/exceptions")

    def digests(rows: DataFrame) -> DataFrame:
        # JSON leaves null fields out, which keeps them apart from empty text.
        return rows.select("dataset_id", F.unhex(F.sha2(F.to_json(F.struct(*records.columns)), 256)).alias("digest"))

    rebuilt = rebuild_records(frames, catalogue, exceptions)
    changed = digests(records).join(digests(rebuilt), ["dataset_id", "digest"], "left_anti").count()
    if changed:
        raise RuntimeError(f"{changed} records cannot be rebuilt from {folder}")
    return catalogue


def program_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of observing programs, stored beside a slim frame table."""
    return store_by_program(spark, _log(spark, data_dir), run_folder(spark, "programs"))


def program_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs that observed the same spot of sky with the same instrument and filter."""
    frames = _science_positions(spark, data_dir, "program_id", "instrument", "filter").where("program_id IS NOT NULL")
    return overlaps_of(frames, run_folder(spark, "program_overlaps"))
