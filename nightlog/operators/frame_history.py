"""Frames in time: what re-deliveries changed, blocks of one program within a
night, and the nearest calibration frames.

The order within a frame's deliveries or an instrument's night comes from windows
over exactly that group, so no task sees more than one night or frame needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.numeric import decimal_double
from nightlog.functions.times import timestamp_ntz_flexible, utc_instant_flexible
from nightlog.operators.log_summaries import current_records
from nightlog.operators.science import is_science
from nightlog.schemas import LOG_FIELDS

CALIBRATION_TYPES = ["BIAS", "DARK", "FLAT", "LAMP", "WAVE"]
#: Frames without light suit every set-up of their instrument.
WITHOUT_LIGHT = ["BIAS", "DARK"]
SETUP = ["filter", "grism", "grating", "slit"]


def frame_change_log(log: DataFrame) -> DataFrame:
    """One row per field in which a frame's record differs from the one delivered
    before it: ``dataset_id``, ``changed_at``, ``shard``, ``field``, ``old_value``
    and ``new_value``. Exact repeats stand next to each other and give no rows."""
    deliveries = Window.partitionBy("dataset_id").orderBy("ingested_at", "shard", *LOG_FIELDS)
    record = F.struct(*LOG_FIELDS)
    compared = log.withColumn("_before", F.lag(record).over(deliveries)).where("_before IS NOT NULL")
    fields = F.array(
        *(F.struct(F.lit(c).alias("field"), F.col(f"_before.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in LOG_FIELDS)
    )
    changed = F.filter(fields, lambda f: ~f.old_value.eqNullSafe(f.new_value))
    return compared.select("dataset_id", F.col("ingested_at").alias("changed_at"), "shard", F.inline(changed))


def observing_blocks(log: DataFrame) -> DataFrame:
    """Runs of frames of one program, per instrument and night (noon to noon UTC):
    ``block`` numbers them, ``gap_before_s`` is the pause since the block before.
    Frames without an instrument or a readable time are left out."""
    taken = timestamp_ntz_flexible(F.col("obs_timestamp"))
    frames = (
        current_records(log)
        .select("instrument", "program_id", "dataset_id", taken.alias("taken"), F.unix_micros(utc_instant_flexible(F.col("obs_timestamp"))).alias("us"))
        .where("instrument IS NOT NULL AND taken IS NOT NULL")
        .withColumn("night", F.to_date(F.col("taken") - F.expr("INTERVAL 12 HOURS")))
    )
    night = Window.partitionBy("instrument", "night").orderBy("taken", "dataset_id")
    # The first frame has no row before it, which a null program must not be taken for.
    before = F.lag(F.struct("program_id")).over(night)
    starts = before.isNull() | ~before.program_id.eqNullSafe(F.col("program_id"))
    blocks = (
        frames.withColumn("_starts", starts.cast("long"))
        .withColumn("block", F.sum("_starts").over(night))
        .groupBy("instrument", "night", "block")
        .agg(
            F.first("program_id").alias("program_id"),
            F.count(F.lit(1)).alias("frames"),
            F.min("taken").alias("first_frame"),
            F.max("taken").alias("last_frame"),
            F.min("us").alias("_first"),
            F.max("us").alias("_last"),
        )
    )
    last = F.lag("_last").over(Window.partitionBy("instrument", "night").orderBy("block"))
    return blocks.withColumn("gap_before_s", (F.col("_first") - last) / 1e6).drop("_first", "_last")


def match_calibrations(log: DataFrame) -> DataFrame:
    """For each science frame and calibration type the suitable frame nearest in
    time: ``calib_id`` and ``gap_seconds``, null if none suits. Of equally near
    ones the earlier wins, then the least id.

    An instrument's calibrations are not gathered in one task: frames are compared
    within a day, and the nearest calibration of other days comes from a table
    with one row per set-up and day.
    """
    frames = current_records(log).select(
        "dataset_id", "instrument", *SETUP, "category", "obs_type", F.unix_micros(utc_instant_flexible(F.col("obs_timestamp"))).alias("us")
    )
    calibration = (F.col("category") == "CALIB") & F.col("obs_type").isin(CALIBRATION_TYPES)
    frames = frames.where(F.col("us").isNotNull() & (is_science() | calibration))
    types = F.when(is_science(), F.array(*map(F.lit, CALIBRATION_TYPES))).otherwise(F.array("obs_type"))
    frames = frames.withColumn("science", is_science()).withColumn("calib_type", F.explode(types))
    any_setup = F.col("calib_type").isin(WITHOUT_LIGHT)
    setup = F.struct("instrument", *(F.when(~any_setup, F.col(c)).alias(c) for c in SETUP))
    frames = frames.select(
        "dataset_id",
        "calib_type",
        setup.alias("setup"),
        F.floor(F.col("us") / 86_400_000_000).alias("day"),
        "us",
        "science",
        F.when(~F.col("science"), F.struct("us", "dataset_id")).alias("calib"),
    )

    days = frames.groupBy("calib_type", "setup", "day").agg(
        F.min("calib").alias("first"), F.min_by("calib", F.when(~F.col("science"), F.struct(-F.col("us"), "dataset_id"))).alias("last")
    )
    other_days = Window.partitionBy("calib_type", "setup").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("calib_type").alias("_type"),
        F.col("setup").alias("_setup"),
        F.col("day").alias("_day"),
        F.last("last", ignorenulls=True).over(other_days.orderBy("day")).alias("earlier"),
        F.last("first", ignorenulls=True).over(other_days.orderBy(F.desc("day"))).alias("later"),
    )

    same_day = Window.partitionBy("calib_type", "setup", "day").rowsBetween(Window.unboundedPreceding, 0)
    nearest = frames.select(
        "*",
        # At the same moment, calibrations come before science frames and the least id last.
        F.last("calib", ignorenulls=True).over(same_day.orderBy("us", "science", F.desc("dataset_id"))).alias("before"),
        F.last("calib", ignorenulls=True).over(same_day.orderBy(F.desc("us"), F.desc("dataset_id"))).alias("after"),
    ).where("science")
    same = F.col("calib_type").eqNullSafe(F.col("_type")) & F.col("setup").eqNullSafe(F.col("_setup")) & (F.col("day") == F.col("_day"))
    nearest = nearest.join(days, same, "left").select(
        "dataset_id", "calib_type", "us", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )
    earlier = F.col("after").isNull() | (F.col("us") - F.col("before.us") <= F.col("after.us") - F.col("us"))
    chosen = F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after"))
    return nearest.withColumn("_chosen", chosen).select(
        "dataset_id", "calib_type", F.col("_chosen.dataset_id").alias("calib_id"), (F.abs(F.col("_chosen.us") - F.col("us")) / 1e6).alias("gap_seconds")
    )


def night_time_use(log: DataFrame) -> DataFrame:
    """Per instrument and night (noon to noon UTC): frames, seconds from the first start
    to the last end (``span_s``), seconds with an open shutter (``open_s``, overlaps
    counted once), the longest pause and the frames that overlap others.

    A frame belongs to the night in which it starts. Frames without an instrument, a
    readable time or a usable exposure time are left out.
    """
    text = F.col("obs_timestamp")
    start = F.unix_micros(utc_instant_flexible(text)).cast("double")
    frames = (
        current_records(log)
        .select(
            "instrument",
            F.to_date(timestamp_ntz_flexible(text) - F.expr("INTERVAL 12 HOURS")).alias("night"),
            "dataset_id",
            start.alias("start"),
            (start + F.round(decimal_double(F.col("exposition_time")) * 1e6)).alias("end"),
        )
        .where("instrument IS NOT NULL AND end >= start")
    )
    night = Window.partitionBy("instrument", "night").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("end").over(night.orderBy("start", "end", "dataset_id"))
    # Frames of no length overlap nothing, so the next start is that of a longer one.
    later = F.last(F.when(F.col("end") > F.col("start"), F.col("start")), ignorenulls=True)
    later = later.over(night.orderBy(F.desc("start"), F.desc("end"), F.desc("dataset_id")))
    placed = frames.select("*", F.coalesce(earlier, "start").alias("earlier"), later.alias("later"))
    overlaps = (F.col("end") > F.col("start")) & ((F.col("earlier") > F.col("start")) | (F.col("later") < F.col("end")))

    def seconds(micros):
        return F.round(micros / 1e6, 4)

    return placed.groupBy("instrument", "night").agg(
        F.count(F.lit(1)).alias("frames"),
        seconds(F.max("end") - F.min("start")).alias("span_s"),
        seconds(F.sum(F.greatest(F.lit(0.0), F.col("end") - F.greatest("start", "earlier")))).alias("open_s"),
        seconds(F.max(F.greatest(F.lit(0.0), F.col("start") - F.col("earlier")))).alias("longest_pause_s"),
        F.count_if(overlaps).alias("overlapping"),
    )
