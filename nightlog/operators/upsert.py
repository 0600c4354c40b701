"""Upsert of log records into a frame table keyed by ``dataset_id``, shard by shard.

The table lies in buckets of hashed ids. Taking in a shard merges its records with
those of the buckets that its ids fall into and leaves all other buckets as they are.
One snapshot lists the buckets' current folders and the shards taken in, so a stop at
any point loses nothing and no shard counts twice.

The merge rule is a maximum (latest ``ingested_at``, then larger shard, then greatest
fields), so the order in which shards come does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.operators.log_summaries import current_records
from nightlog.sinks.snapshots import Snapshot, SnapshotTable


def bucket_of(buckets: int) -> Column:
    """The bucket of a ``dataset_id``. Shuffles by this id use the same hash: with as
    many buckets as shuffle partitions, every task writes one bucket."""
    return F.pmod(F.hash("dataset_id"), F.lit(buckets)).alias("bucket")


def taken_in(spark: SparkSession, root: str) -> list[int]:
    """Shards that the frame table at ``root`` holds."""
    return SnapshotTable(spark, root).latest().notes.get("shards", [])


def stored_frames(table: SnapshotTable, now: Snapshot, like: DataFrame, buckets: list[int] | None = None) -> DataFrame:
    """The frame table, or only some of its ``buckets``, with the columns of ``like``."""
    parts = None if buckets is None else [p for p in (f"bucket={b}" for b in buckets) if p in now.folders]
    return table.read(now, like.schema, parts)


def upsert_shards(
    spark: SparkSession, log: DataFrame, root: str, shards: list[int] | None = None, buckets: int | None = None
) -> DataFrame:
    """Take ``shards`` of ``log`` (default: all) into the frame table at ``root``, also
    late ones; those it already holds are skipped. Returns the whole table.

    A new table gets ``buckets`` buckets, by default the session's shuffle partitions. A
    bucket is rewritten as a whole: choose enough to keep each within about a gigabyte.
    """
    table = SnapshotTable(spark, root)
    now = table.latest()
    if shards is None:
        shards = [r[0] for r in log.select("shard").distinct().collect()]
    pending = sorted(set(shards) - set(now.notes.get("shards", [])))
    if pending:
        buckets = now.notes.get("buckets") or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        incoming = log.where(F.col("shard").isin(pending))
        stored = None
        if now.folders:
            touched = [r[0] for r in incoming.select(bucket_of(buckets)).distinct().collect()]
            stored = stored_frames(table, now, log, touched)
        merged = current_records(incoming if stored is None else stored.unionByName(incoming))
        folders = table.write_parts(merged.withColumn("bucket", bucket_of(buckets)), "bucket")
        held = sorted({*now.notes.get("shards", []), *pending})
        now = table.commit(now, folders, {"shards": held, "buckets": buckets})
    return stored_frames(table, now, log)
