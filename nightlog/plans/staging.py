"""Warehouse path for raw log export lines (``obs_csv_lines``): positional
staging tables, width checks, delimiter repair, value profiles and the typed
observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nightlog.operators import staging as ops
from nightlog.operators.log_summaries import type_observations
from nightlog.plans.text import using_database
from nightlog.schemas import LOG_FIELDS, STAGING_PREFIX, staging_schema
from nightlog.sinks.files import materialize
from nightlog.sources.catalog import append, create_table
from nightlog.sources.tables import read_table, run_folder, work_root

RAW_COMMENT = "Raw observation log export lines split at every comma into 33 positional strings"
CLEAN_COMMENT = "Observation log export lines after delimiter repair, 33 positional strings"
TYPED_COMMENT = "Observation log with named and typed columns"
IMPORT_COMMENT = "Lines of comma-delimited files split at every comma"
DATABASE = "observatory"
KEYS = [StructField("shard", LongType(), True), StructField("line_no", LongType(), True)]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_csv_lines")


def _database_location(spark: SparkSession) -> str:
    return f"{work_root(spark)}/nightlog/warehouse/{DATABASE}.db"


def load_staging_table(spark: SparkSession, staged: DataFrame, table: str, location: str, comment: str) -> DataFrame:
    """Create a commented positional staging table and append ``staged`` to it."""
    schema = StructType(KEYS + staging_schema().fields)
    create_table(spark, f"{DATABASE}.{table}", schema, location, comment, replace=True)
    append(staged, f"{DATABASE}.{table}")
    return spark.table(f"{DATABASE}.{table}")


def raw_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw line as 33 positional strings in a commented table."""
    folder = run_folder(spark, "raw_import")
    with using_database(spark, DATABASE, _database_location(spark)):
        return load_staging_table(
            spark, ops.stage_positional(_lines(spark, data_dir)), "raw_lines", f"{folder}/raw_lines", RAW_COMMENT
        )


def column_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.column_width(_lines(spark, data_dir))


def repair_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired lines, also written as text files (one line per input line)."""
    repaired = ops.repair(_lines(spark, data_dir)).select("shard", "line_no", "value")
    repaired.select("value").write.mode("error").text(f"{run_folder(spark, 'repair')}/lines")
    return repaired


def repaired_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repaired_width_check(_lines(spark, data_dir))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = ops.stage_positional(ops.repair(_lines(spark, data_dir)))
    return ops.profile_values(staged, [f.name for f in staging_schema().fields])


def observation_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines -> raw staging table -> repaired text files -> clean staging
    table -> typed observation table; returns the typed table."""
    folder = run_folder(spark, "warehouse")
    lines = _lines(spark, data_dir)
    with using_database(spark, DATABASE, _database_location(spark)):
        load_staging_table(spark, ops.stage_positional(lines), "raw_lines", f"{folder}/raw_lines", RAW_COMMENT)
        # repaired lines are written as files keyed by shard and line, then loaded
        repaired_path = f"{folder}/repaired_lines"
        ops.repair(lines).select("shard", "line_no", "value").write.mode("error").parquet(repaired_path)
        clean = load_staging_table(
            spark,
            ops.stage_positional(spark.read.parquet(repaired_path)),
            "clean_lines",
            f"{folder}/clean_lines",
            CLEAN_COMMENT,
        )
        typed = type_observations(ops.staged_to_log(clean), keys=["shard", "line_no"])
        create_table(
            spark, f"{DATABASE}.observations_typed", typed.schema, f"{folder}/typed", TYPED_COMMENT, replace=True
        )
        append(typed, f"{DATABASE}.observations_typed")
        return spark.table(f"{DATABASE}.observations_typed")


def import_unknown_csv(
    spark: SparkSession, path: str, table: str = "imported_lines", prefix: str = STAGING_PREFIX, location: str | None = None
) -> DataFrame:
    """Load comma-delimited text files of unknown width at ``path`` into the generic
    table ``table``, one string column for each piece of the widest line, and
    describe its columns. Lines end at a line feed, with or without a carriage
    return before it; the files stay."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    staged = ops.import_raw(lines, prefix=prefix, keys=())
    with using_database(spark, DATABASE, _database_location(spark)):
        name = f"{DATABASE}.{table}"
        location = location or f"{run_folder(spark, 'unknown_csv')}/{table}"
        create_table(spark, name, staged.schema, location, IMPORT_COMMENT, replace=True)
        append(staged, name)
        return ops.describe_columns(spark.table(name), staged.columns)


def recover_log(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Recover the records of raw export ``lines`` (``shard``, ``line_no``, ``value``)
    and write under ``folder``:

    * ``shards``: whole records as quoted CSV, one folder per shard
    * ``quarantine``: the text of the other lines, with their problem
    * ``problems``: the number of lines per problem, null for whole ones

    Returns one row per line, with its problem or its 32 fields.
    """
    found = materialize(ops.recover_records(lines), f"{folder}/lines")
    whole = found.where("problem IS NULL").select("shard", *LOG_FIELDS)
    whole.write.partitionBy("shard").options(
        quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{folder}/shards")
    found.where("problem IS NOT NULL").select("shard", "line_no", "value", "problem").write.parquet(f"{folder}/quarantine")
    found.groupBy("problem").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{folder}/problems")
    return found.select("shard", "line_no", "problem", *LOG_FIELDS)


def raw_log_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true records of the raw export lines; broken lines are put in quarantine."""
    return recover_log(spark, _lines(spark, data_dir), run_folder(spark, "recovered_log"))
