"""Raw delimited lines: positional staging, width detection, delimiter repair
and value profiles. Every line-level step is a projection (no shuffle); only
the reports aggregate."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from nightlog.functions.lines import piece_count, positional, repair_delimiters, split_export_line
from nightlog.schemas import LOG_FIELDS, STAGING_PREFIX, STAGING_WIDTH


def stage_positional(
    lines: DataFrame,
    width: int = STAGING_WIDTH,
    prefix: str = STAGING_PREFIX,
    col: str = "value",
    keys=("shard", "line_no"),
    empty_as_null: bool = False,
) -> DataFrame:
    """Split every line at every comma (quotes ignored) into ``width`` positional
    strings ``prefix0 ..``; missing pieces are null, extra pieces dropped, empty
    pieces kept as '' unless ``empty_as_null``."""
    return lines.select(*keys, *positional(F.col(col), width, prefix, empty_as_null))


def import_raw(
    lines: DataFrame,
    width: int | None = None,
    prefix: str = STAGING_PREFIX,
    col: str = "value",
    keys=("shard", "line_no"),
) -> DataFrame:
    """Positional import of a delimited file of unknown shape: with ``width``
    unset, the width is the largest number of comma-separated pieces on any
    line (one aggregate returning a single number), then every line is split
    into that many ``prefix<i>`` strings."""
    if width is None:
        width = column_width(lines, col).first()["width"] or 1
    return stage_positional(lines, width, prefix, col, keys)


def describe_columns(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, by ``position``: how many rows have text there (``filled``),
    empty text (``empty``) or null (``missing``). Rows are counted in one scan and
    however many columns there are, tasks ship one row for each."""
    cells = table.select(F.posexplode(F.array(*columns)).alias("position", "piece"))
    counts = cells.groupBy("position").agg(
        F.count(F.when(F.col("piece") != "", 1)).alias("filled"),
        F.count(F.when(F.col("piece") == "", 1)).alias("empty"),
        F.count(F.when(F.col("piece").isNull(), 1)).alias("missing"),
    )
    name = F.get(F.array(*map(F.lit, columns)), F.col("position"))
    return counts.select("position", name.alias("column_name"), "filled", "empty", "missing")


def repair(lines: DataFrame, col: str = "value") -> DataFrame:
    """Blank the commas inside innermost parentheses of every line."""
    return lines.withColumn(col, repair_delimiters(F.col(col)))


def column_width(lines: DataFrame, col: str = "value") -> DataFrame:
    """Width of a delimited file (most comma-separated pieces on any line),
    with counts of lines shorter and longer than the most common width.

    One aggregate reduces the lines to one row per distinct width (a handful);
    the mode and totals are computed over that tiny table.
    """
    by_width = lines.groupBy(piece_count(F.col(col)).alias("pieces")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(F.lit(0))
    # most common width; ties go to the smaller width
    with_mode = by_width.withColumn("mode", F.max_by("pieces", F.struct(F.col("n"), -F.col("pieces"))).over(whole))
    return with_mode.agg(
        F.max("pieces").cast("int").alias("width"),
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("pieces") < F.col("mode"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "short_lines"
        ),
        F.coalesce(F.sum(F.when(F.col("pieces") > F.col("mode"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "long_lines"
        ),
    )


def repaired_width_check(lines: DataFrame, width: int = STAGING_WIDTH, col: str = "value") -> DataFrame:
    """Per shard: lines, blank lines, and non-blank lines with exactly
    ``width`` pieces after repair (ok), fewer (short), more (long), and with
    ``width`` pieces before repair."""
    value = F.col(col)
    after = piece_count(repair_delimiters(value))
    before = piece_count(value)
    filled = value != ""
    return lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~filled, 1)).alias("blank"),
        F.count(F.when(filled & (after == width), 1)).alias("ok"),
        F.count(F.when(filled & (after < width), 1)).alias("short"),
        F.count(F.when(filled & (after > width), 1)).alias("long"),
        F.count(F.when(filled & (before == width), 1)).alias("before_ok"),
    )


def profile_values(staged: DataFrame, columns: list[str], limit: int = 100, sample: float = 0.01) -> DataFrame:
    """Up to ``limit`` distinct values per column (null first, then code-point
    order).

    The values listed for a column are never greater than those that a sample of
    the rows would list. These bounds, one per column, are found first; the scan of
    all rows then drops greater values before anything is shuffled.
    """

    def least(rows: DataFrame, bounds: dict[str, str]) -> DataFrame:
        pairs = F.array(
            *(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(bounds.get(c)).cast("string").alias("bound")) for c in columns)
        )
        values = rows.select(F.inline(pairs)).where("value IS NULL OR bound IS NULL OR value <= bound")
        order = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
        distinct = values.select("column_name", "value").distinct()
        return distinct.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit)

    found = least(staged.sample(sample, seed=1), {}).where(F.col("_rank") == limit).collect()
    return least(staged, {r["column_name"]: r["value"] for r in found}).drop("_rank")


def staged_to_log(staged: DataFrame, prefix: str = STAGING_PREFIX, keys=("shard", "line_no")) -> DataFrame:
    """Positions 0..31 of a staging table as the 32 named log fields (empty
    text as null)."""
    return staged.select(
        *keys, *[F.nullif(F.col(f"{prefix}{i}"), F.lit("")).alias(name) for i, name in enumerate(LOG_FIELDS)]
    )


@F.pandas_udf(ArrayType(StringType()))
def _export_fields(lines: pd.Series) -> pd.Series:
    return lines.map(split_export_line, na_action="ignore")


def recover_records(lines: DataFrame) -> DataFrame:
    """Every line with the 32 log fields it holds, or the ``problem`` that keeps it from
    being a record: ``blank``, ``unclosed`` (a quote or parenthesis) or ``width`` (not 32
    fields and a trailing comma). Empty fields are null; one carriage return at the end
    is not part of the line."""
    fields = _export_fields(F.regexp_replace("value", r"\r\z", ""))
    split = lines.select("shard", "line_no", "value", fields.alias("_fields"))
    whole = (F.size("_fields") == len(LOG_FIELDS) + 1) & (F.get("_fields", F.lit(len(LOG_FIELDS))) == "")
    problem = F.when(F.col("value").isin("", "\r"), "blank").when(F.col("_fields").isNull(), "unclosed").when(~whole, "width")
    found = split.withColumn("problem", problem)
    return found.select(
        "shard",
        "line_no",
        "value",
        "problem",
        *(F.when(F.col("problem").isNull(), F.nullif(F.get("_fields", F.lit(i)), F.lit(""))).alias(c) for i, c in enumerate(LOG_FIELDS)),
    )
