"""Keyed, layout-independent sampling.

A row is kept when the first eight hex digits of ``md5('<seed>:<key>')``, read
as an unsigned 32-bit number, are below ``fraction * 2**32``. Unlike
``DataFrame.sample`` the decision depends only on the key, so it is the same on
any partitioning, on a retry and in any other engine with MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_sample_condition(key: Column, fraction: float, seed=3) -> Column:
    return md5_bucket(key, seed) < F.lit(fraction * 2**32)


def sample_rows(df, fraction: float, seed: int = 3, key: str | None = None):
    """Seeded sample without replacement. With a ``key`` column the keyed MD5
    rule is used (same rows on any layout, rows sharing a key kept together);
    without one, Spark's Bernoulli ``DataFrame.sample``, whose choice depends
    on the partitioning."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(keyed_sample_condition(F.col(key), fraction, seed))
