"""Keys that earlier micro-batches have passed on, found without reading them all.

Keys lie in buckets of their hash. Each batch adds one set of new keys with a Bloom
filter for every bucket. Looking up a batch's keys reads the filters of their buckets
first, and then only the buckets whose filters know one of the keys. After
``MOST_SETS`` batches all sets are merged into one.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.sinks.snapshots import Snapshot, SnapshotTable

SEEN_BUCKETS = 64
MOST_SETS = 16
#: Bits for each key and positions set for it: about one unknown key in 120 passes.
KEY_BITS = 10
KEY_POSITIONS = 5

FILTERS = "bucket int, bits binary"


def _positions(low: np.ndarray, high: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each key, from its two hashes."""
    steps = np.arange(KEY_POSITIONS, dtype=np.uint64)[:, None]
    return (low.to_numpy().view(np.uint64) + steps * high.to_numpy().view(np.uint64)) % np.uint64(bits)


def bloom_filter(keys: pd.DataFrame) -> pd.DataFrame:
    """The filter of one bucket's keys, given by their hashes ``low`` and ``high``."""
    bits = np.zeros(-(-KEY_BITS * len(keys) // 8) * 8, bool)
    bits[_positions(keys["low"], keys["high"], len(bits))] = True
    return pd.DataFrame({"bucket": keys["bucket"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})


def may_hold(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The bucket, if one of its filters knows one of the keys."""
    for packed in filters["bits"]:
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        if len(keys) and bits[_positions(keys["low"], keys["high"], len(bits))].all(axis=0).any():
            return keys[["bucket"]].iloc[:1]
    return pd.DataFrame({"bucket": np.array([], np.int32)})


class SeenKeys:
    """The keys in column ``key`` passed on so far, as parts of a snapshot table."""

    def __init__(self, table: SnapshotTable, now: Snapshot, key: str, buckets: int = SEEN_BUCKETS):
        self.table, self.now, self.key = table, now, key
        self.buckets = now.notes.get("seen_buckets", buckets)
        self.filters = [p for p in now.folders if p.startswith("filters-")]

    def _hashed(self, rows: DataFrame) -> DataFrame:
        key = F.col(self.key)
        bucket = F.pmod(F.hash(key), F.lit(self.buckets)).alias("bucket")
        return rows.select(key, bucket, F.xxhash64(key).alias("low"), F.xxhash64(key, F.lit(1)).alias("high"))

    def _stored(self, buckets: Iterable[int]) -> DataFrame:
        """The keys in these buckets, of all sets."""
        endings = tuple(f"/bucket={b}" for b in buckets)
        return self.table.read(self.now, f"{self.key} string", [p for p in self.now.folders if p.endswith(endings)])

    def buckets_to_read(self, rows: DataFrame) -> list[int]:
        """The buckets that may hold a key of ``rows``."""
        filters = self.table.read(self.now, FILTERS, self.filters)
        keys = self._hashed(rows).select("bucket", "low", "high")
        found = keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(may_hold, "bucket int")
        return sorted(r[0] for r in found.collect())  # at most one row for each bucket

    def without_seen(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those whose key was passed on before."""
        return rows.join(self._stored(self.buckets_to_read(rows)), self.key, "left_anti").select(*rows.columns)

    def remember(self, rows: DataFrame, batch: int) -> tuple[dict[str, str | None], dict]:
        """Write the keys of ``rows`` and their filters; returns the parts and notes that change."""
        keys, replaced = rows.select(self.key), {}
        if len(self.filters) >= MOST_SETS:
            keys = keys.unionByName(self._stored(range(self.buckets)))
            replaced = {p: None for p in self.now.folders if p.startswith(("keys-", "filters-"))}
        hashed = self._hashed(keys)
        written = self.table.write_parts(hashed.select(self.key, "bucket").repartition("bucket"), "bucket")
        filters = self.table.write(hashed.groupBy("bucket").applyInPandas(bloom_filter, FILTERS), "filters")
        sets = {f"keys-{batch}/{part}": folder for part, folder in written.items()}
        return replaced | sets | {f"filters-{batch}": filters}, {"seen_buckets": self.buckets}
