"""Summaries of the observation log: counts, means, per-program, per-night,
per-investigator and per-shard reports, typing and validation.

Every summary is a two-phase hash aggregate: each task pre-aggregates its rows,
so a hot key (one calibration program holds about a tenth of the log) costs one
partial row per task in the shuffle, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.angles import angle_status, declination_degrees, right_ascension_degrees
from nightlog.functions.numeric import decimal_double, decimal_float
from nightlog.functions.times import iso_date, strict_utc_seconds, timestamp_ntz_flexible, utc_instant_flexible
from nightlog.functions.times import utc_date_of_seconds
from nightlog.functions.weeks import standard_week, standard_year
from nightlog.operators.science import is_science
from nightlog.schemas import LOG_FIELDS

FLOAT_FIELDS = ["exposition_time", "filter_lambda_min", "filter_lambda_max", "airmass", "seeing"]
DEFAULT_REQUIRED = ["right_ascension", "declination", "template_start", "exposition_time", "instrument"]


def _n() -> Column:
    return F.count(F.lit(1))


def type_observations(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 32 fields with names and types: angles in degrees (standard
    convention), times as TIMESTAMP_NTZ (UTC wall time), dates, floats and the
    MJD as numbers. Unparsable values become null, never errors. ``keys`` are
    passed through in front."""
    typed = {
        "right_ascension": right_ascension_degrees(F.col("right_ascension")),
        "declination": declination_degrees(F.col("declination")),
        "obs_timestamp": timestamp_ntz_flexible(F.col("obs_timestamp")),
        "template_start": timestamp_ntz_flexible(F.col("template_start")),
        "release_date": iso_date(F.col("release_date")),
        "obs_mjd": decimal_double(F.col("obs_mjd")),
        **{c: decimal_float(F.col(c)) for c in FLOAT_FIELDS},
    }
    return log.select(*keys, *[typed.get(c, F.col(c)).alias(c) for c in LOG_FIELDS])


def count_by_mode(log: DataFrame) -> DataFrame:
    """Observations per observing technique (``obs_nature``), null its own group."""
    return log.groupBy("obs_nature").agg(_n().alias("observation_count"))


def avg_declination(log: DataFrame) -> DataFrame:
    """Mean declination in signed degrees per instrument (usable values only)."""
    return log.groupBy("instrument").agg(F.avg(declination_degrees(F.col("declination"))).alias("avg_declination"))


def observation_hour(col: str = "obs_timestamp") -> Column:
    return F.hour(timestamp_ntz_flexible(F.col(col))).cast("int")


def seeing_by_hour(log: DataFrame) -> DataFrame:
    """Mean seeing (read as a 32-bit float) per UTC hour, ordered by hour."""
    seeing = decimal_float(F.col("seeing")).cast("double")
    return (
        log.groupBy(observation_hour().alias("hour"))
        .agg(F.avg(seeing).alias("avg_seeing"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def seeing_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of seeing per UTC hour. Each group
    keeps a bounded quantile sketch (rank error about n/accuracy), merged
    across tasks, so no group is ever gathered whole."""
    seeing = decimal_double(F.col("seeing"))
    return (
        log.groupBy(observation_hour().alias("hour"))
        .agg(
            F.count(seeing).alias("n"),
            F.percentile_approx(seeing, 0.5, accuracy).alias("p50"),
            F.percentile_approx(seeing, 0.9, accuracy).alias("p90"),
        )
        .orderBy(F.col("hour").asc_nulls_first())
    )


def drop_incomplete(log: DataFrame, columns: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """Rows whose chosen columns are all non-null (empty or junk text counts as
    filled). A narrow filter that the scan can push down."""
    return log.dropna(how="any", subset=list(columns))


def release_schedule(log: DataFrame) -> DataFrame:
    """Frames and science exposure hours becoming public per release month."""
    exposure = F.when(is_science(), decimal_double(F.col("exposition_time")))
    return log.groupBy(F.trunc(iso_date(F.col("release_date")), "month").alias("month")).agg(
        _n().alias("frames"), (F.sum(exposure) / 3600.0).alias("science_hours")
    )


def coordinate_parse_report(log: DataFrame) -> DataFrame:
    """How the coordinates of science rows parse, per instrument."""
    return (
        log.filter(is_science())
        .groupBy(
            "instrument",
            angle_status(F.col("right_ascension")).alias("ra_status"),
            angle_status(F.col("declination")).alias("dec_status"),
        )
        .agg(_n().alias("rows"))
    )


def instrument_weekly_exposure(log: DataFrame) -> DataFrame:
    """Science frames and exposure hours per instrument and Monday-based week."""
    seconds = strict_utc_seconds(F.col("template_start"))
    dated = (
        log.filter(is_science())
        .select("instrument", seconds.alias("t"), decimal_double(F.col("exposition_time")).alias("exposure"))
        .filter(F.col("t").isNotNull())
        .withColumn("d", utc_date_of_seconds(F.col("t")))
    )
    return dated.groupBy(
        "instrument",
        standard_year(F.col("d")).cast("int").alias("adjusted_year"),
        standard_week(F.col("d")).alias("adjusted_week"),
    ).agg(_n().alias("frames"), (F.sum("exposure") / 3600.0).alias("exposure_hours"))


def program_exposure_summary(log: DataFrame) -> DataFrame:
    """Per program: frames, science frames and exposure, first and last UTC
    observing date and the number of instruments used."""
    science = is_science()
    obs_date = F.to_date(timestamp_ntz_flexible(F.col("obs_timestamp")))
    return log.groupBy("program_id").agg(
        _n().alias("frames"),
        F.count(F.when(science, 1)).alias("science_frames"),
        F.sum(F.when(science, decimal_double(F.col("exposition_time")))).alias("science_exposure_s"),
        F.min(obs_date).alias("first_date"),
        F.max(obs_date).alias("last_date"),
        F.countDistinct("instrument").alias("instruments"),
    )


def instrument_downtime_nights(log: DataFrame) -> DataFrame:
    """Per instrument, each night (noon to noon UTC) between its first and last
    frame on which it took none, with the length of the unbroken gap. Rows without
    an instrument or a readable time are left out."""
    night = (timestamp_ntz_flexible(F.col("obs_timestamp")) - F.expr("INTERVAL 12 HOURS")).cast("date")
    nights = log.select("instrument", night.alias("night")).where("instrument IS NOT NULL AND night IS NOT NULL").distinct()
    following = F.lead("night").over(Window.partitionBy("instrument").orderBy("night"))
    gaps = nights.withColumn("next", following).withColumn("gap_nights", F.datediff("next", "night").cast("long") - 1)
    missed = F.explode(F.sequence(F.date_add("night", 1), F.date_sub("next", 1))).alias("night")
    return gaps.where("gap_nights > 0").select("instrument", missed, "gap_nights")


def nightly_instrument_log(log: DataFrame) -> DataFrame:
    """Per observing night (noon to noon UTC) and instrument: frames, science
    frames and mean seeing."""
    ts = timestamp_ntz_flexible(F.col("obs_timestamp"))
    return (
        log.withColumn("_ts", ts)
        .filter(F.col("_ts").isNotNull())
        .groupBy(F.to_date(F.col("_ts") - F.expr("INTERVAL 12 HOURS")).alias("night"), "instrument")
        .agg(
            _n().alias("frames"),
            F.count(F.when(is_science(), 1)).alias("science_frames"),
            F.avg(decimal_double(F.col("seeing"))).alias("mean_seeing"),
        )
    )


def investigator_names(text: Column) -> Column:
    """Distinct names of a '; '-separated list, blanks trimmed, empties dropped."""
    names = F.transform(F.split(text, ";", -1), lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t]+$", ""))
    return F.array_distinct(F.filter(names, lambda s: s != ""))


def investigator_programs(log: DataFrame) -> DataFrame:
    """Per investigator: distinct programs and frames naming them."""
    return (
        log.filter(F.col("investigators").isNotNull())
        .select(F.explode(investigator_names(F.col("investigators"))).alias("investigator"), "program_id")
        .groupBy("investigator")
        .agg(F.countDistinct("program_id").alias("programs"), _n().alias("frames"))
    )


def top_targets_by_exposure(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` targets with the most science exposure. The full ranking is a
    top-k sort (each task keeps its best k); ranks are numbered on the k rows."""
    totals = (
        log.filter(is_science() & F.col("obs_name").isNotNull())
        .groupBy("obs_name")
        .agg(
            F.coalesce(F.sum(decimal_double(F.col("exposition_time"))), F.lit(0.0)).alias("total_exposure_s"),
            _n().alias("frames"),
        )
    )
    order = [F.col("total_exposure_s").desc(), F.col("frames").desc(), F.col("obs_name").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "obs_name",
        "total_exposure_s",
        "frames",
    )


def corrected_frames(log: DataFrame) -> DataFrame:
    """Frames delivered more than once: copies, distinct versions of the 32
    fields (nulls equal) and first/last arrival.

    One scan: records are told apart by a digest of their fields, so a task ships
    an id and a digest for each version it has seen, never whole records."""
    # JSON leaves null fields out, which keeps them apart from empty text.
    version = F.unhex(F.sha2(F.to_json(F.struct(*LOG_FIELDS)), 256)).alias("_version")
    versions = log.groupBy("dataset_id", version).agg(
        _n().alias("_copies"), F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    )
    frames = versions.groupBy("dataset_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_ingested"),
        F.max("_last").alias("last_ingested"),
    )
    return frames.where("copies > 1")


def late_arrivals_report(log: DataFrame, late_days: int = 30) -> DataFrame:
    """Per export shard: rows, undated rows, rows arriving more than
    ``late_days`` after the frame was taken and the longest delay in days."""
    taken = utc_instant_flexible(F.col("obs_timestamp"))
    delay_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(taken)
    return log.groupBy("shard").agg(
        _n().alias("rows"),
        F.count(F.when(taken.isNull(), 1)).alias("undated"),
        F.count(F.when(delay_us > late_days * 86_400_000_000, 1)).alias("late"),
        F.max(delay_us / 86_400_000_000.0).alias("max_delay_days"),
    )


def current_records(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One current record per frame (``dataset_id``, per ``within`` group when
    given): the latest ``ingested_at`` wins, ties go to the larger shard, then
    to the greatest 32 fields compared as text in column order with null
    lowest. A max over a struct in that order: every task pre-reduces its own
    copies before the shuffle, so even a frame with a third of all rows
    reaches its reducer as one row per task."""
    order = ["ingested_at", "shard", *LOG_FIELDS]
    best = log.groupBy(*within, "dataset_id").agg(F.max(F.struct(*order)).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in [*LOG_FIELDS, "shard", "ingested_at"]])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every column in one scan.

    Columns are unpivoted into (column_name, value-as-text) pairs and sketches
    are kept per column name: each task updates its sketches and only the
    sketches are shuffled. (One sketch per column in a single wide aggregate
    would put tens of thousands of buffer fields in one generated class.)
    Casting to text is one-to-one for every column type here.

    Each column gets three HyperLogLog++ sketches over differently prefixed
    values and reports their median: at small counts a sketch undercounts only
    when two values share a register, and the three sketches hash
    independently, so one unlucky collision no longer costs 20% of a
    five-value column; at large counts the median keeps the 1% error.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    )
    v = F.col("value")
    sketches = [
        F.approx_count_distinct(v, rsd),
        F.approx_count_distinct(F.concat(F.lit("\u0001"), v), rsd),
        F.approx_count_distinct(F.concat(F.lit("\u0002"), v), rsd),
    ]
    estimates = df.select(F.inline(pairs)).groupBy("column_name").agg(
        *[e.alias(f"_e{i}") for i, e in enumerate(sketches)]
    )
    a, b, c = (F.col(f"_e{i}") for i in range(3))
    median = a + b + c - F.greatest(a, b, c) - F.least(a, b, c)
    return estimates.select("column_name", median.cast("double").alias("approx_distinct"))


VALIDATION_REASONS = ["bad_obs_timestamp", "bad_template_start", "bad_exposure", "bad_coordinates"]


def validation_reason() -> Column:
    """First failed check of a log record, null when it passes them all."""
    exposure = decimal_double(F.col("exposition_time"))
    coords_bad = (angle_status(F.col("right_ascension")) != "ok") | (angle_status(F.col("declination")) != "ok")
    return (
        F.when(timestamp_ntz_flexible(F.col("obs_timestamp")).isNull(), F.lit("bad_obs_timestamp"))
        .when(strict_utc_seconds(F.col("template_start")).isNull(), F.lit("bad_template_start"))
        .when(exposure.isNull() | (exposure < 0), F.lit("bad_exposure"))
        .when(F.coalesce(is_science(), F.lit(False)) & coords_bad, F.lit("bad_coordinates"))
    )


def validate(log: DataFrame) -> DataFrame:
    """All columns plus ``status`` ('valid' / 'quarantined') and ``reason``."""
    reason = validation_reason()
    return log.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )


def seeing_trend_by_instrument(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly seeing per instrument: frames with a seeing value, approximate
    median and 90th percentile (mergeable quantile sketches, so a busy
    instrument-month is never gathered in one place), by UTC month of
    observation."""
    seeing = decimal_double(F.col("seeing"))
    month = F.trunc(F.to_date(timestamp_ntz_flexible(F.col("obs_timestamp"))), "month")
    return (
        log.select("instrument", month.alias("month"), seeing.alias("seeing"))
        .filter(F.col("month").isNotNull() & F.col("seeing").isNotNull())
        .groupBy("instrument", "month")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.percentile_approx("seeing", 0.5, accuracy).alias("median_seeing"),
            F.percentile_approx("seeing", 0.9, accuracy).alias("p90_seeing"),
        )
    )


def target_filter_coverage(log: DataFrame) -> DataFrame:
    """Per target (``obs_name``, nulls left out) and filter band (null its own
    band): science frames, science exposure seconds (decimal text, others
    ignored) and the number of instruments used, to see which targets have
    multi-band coverage."""
    return (
        log.filter(is_science() & F.col("obs_name").isNotNull())
        .groupBy("obs_name", "filter")
        .agg(
            _n().alias("frames"),
            F.sum(decimal_double(F.col("exposition_time"))).alias("exposure_s"),
            F.countDistinct("instrument").alias("instruments"),
        )
    )
