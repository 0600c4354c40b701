"""Filters of bounded size that tell which hashes may be in a table.

A full filter lets more rows through, so whoever uses one still has to check them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, a power of two.
FILTER_BITS = 1 << 26


def hash_filter(rows: DataFrame, hashed: Column) -> np.ndarray:
    """Bytes whose bits are set for all hashes ``hashed`` of ``rows``."""
    place = hashed.bitwiseAND(FILTER_BITS - 1) + 1  # Spark numbers bits from 1
    bits = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, found in bits.collect():
        out[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, dtype=np.uint8)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the ``hashes`` may be among those of the filter."""
    place = hashes & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def may_be_among(ids: DataFrame) -> Column:
    """A condition on the ``doc_id`` of any table: true for all those of ``ids`` and few
    others. Rows that it leaves out need no shuffle to be told from ``ids``."""
    hashed = F.xxhash64(F.col("doc_id").cast("long"))
    bits = hash_filter(ids, hashed)

    @F.pandas_udf("boolean")
    def among(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits, hashes.to_numpy()))

    return among(hashed)
