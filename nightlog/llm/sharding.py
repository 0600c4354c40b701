"""Sharding by fixed virtual slots.

Records are hashed by id into a fixed number of virtual slots. Bytes are summed
per slot, and a small map assigns slots to shards so that shards hold nearly
equal bytes. A record never changes its slot; to rebalance, only the map is
edited, and each edit is stored as a new version.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlog.sinks.files import file_system, list_partition_dirs, materialize
from nightlog.sources.tables import run_folder

#: Virtual slots; fixed for the life of a corpus, well above any number of shards.
SLOTS = 8192
#: Bytes that a record takes besides its text (its id and text length).
RECORD_OVERHEAD = 16


def slot_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus the
    overhead), ``text_crc32`` and ``virtual_slot`` of every row. Rows without an
    id are spread by their checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    key = F.xxhash64(F.coalesce(F.col("doc_id"), F.col("text_crc32")))
    return rows.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def edit_slot_map(slot_bytes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None) -> dict[int, int]:
    """Slot -> shard for ``shards`` shards of nearly equal bytes.

    Slots stay where ``current`` has them as long as their shard is not above
    the mean; the others, and slots that are new, go to the emptiest shard,
    largest first. The work is bounded by the number of slots.
    """
    mean = sum(slot_bytes.values()) / shards
    load, placed, free = [0] * shards, {}, []
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards and load[shard] + slot_bytes[slot] <= mean:
            placed[slot] = shard
            load[shard] += slot_bytes[slot]
        else:
            free.append(slot)
    heap = [(used, shard) for shard, used in enumerate(load)]
    heapq.heapify(heap)
    for slot in free:
        used, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (used + slot_bytes[slot], shard))
    return placed


def store_slot_map(spark: SparkSession, slot_map: Mapping[int, int], path: str, version: int) -> DataFrame:
    """Write one version of the map to ``<path>/version=<version>`` and read it
    back; fails if that version exists, so stored versions never change."""
    target = f"{path}/version={version}"
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(target)
    return spark.read.schema("virtual_slot int, shard int").parquet(target)


def newest_slot_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The number of the last version under ``path`` (0 if there is none) and the newest
    complete map. A version whose writing was cut short is passed over."""
    fs, Path = file_system(spark, path)
    found = list_partition_dirs(spark, path, "version") if fs.exists(Path(path)) else []
    versions = sorted((int(version), folder) for version, folder in found)
    for _, folder in reversed(versions):
        if fs.exists(Path(f"{folder}/_SUCCESS")):
            return versions[-1][0], dict(map(tuple, spark.read.schema("virtual_slot int, shard int").parquet(folder).collect()))
    return versions[-1][0] if versions else 0, {}


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: at most one entry per slot reaches the driver."""
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from
    0. Places are numbered within each virtual slot and shifted by the rows of
    the shard's earlier slots, so no task handles a whole shard."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy("virtual_slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(slot_map), "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("place", within)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("first") + F.col("place") - 1).cast("long"))
        .drop("place", "first")
    )


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 40, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards``
    shards of nearly equal bytes.

    The map of slots to shards is stored under ``map_path``, by default in a new folder.
    A map that is already there is edited for the present sizes and number of shards,
    moving few slots, and stored as the next version.

    Null texts count as empty; equal rows keep one place each; other columns are
    ignored; an empty table gives an empty result. Both broadcast tables have at
    most one row per virtual slot.
    """
    folder = run_folder(spark, "sharding")
    records = materialize(slot_records(docs, slots), f"{folder}/records")
    map_path = map_path or f"{folder}/slot_map"
    version, current = newest_slot_map(spark, map_path)
    slot_map = edit_slot_map(slot_sizes(records), shards, current)
    return place_records(records, store_slot_map(spark, slot_map, map_path, version + 1))
