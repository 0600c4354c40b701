"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.sinks.files import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of
    ``edges`` (two long columns ``a``, ``b``, never null).

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours and itself to the smallest (large-star and small-star), so
    the number of rounds grows with the logarithm of the graph's diameter. Every
    round is written under ``folder``.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, f"{folder}/edges-0")
    number = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        number += 1
        linked = small.unionByName(least.withColumnRenamed("least", "b")).distinct()
        edges = materialize(linked, f"{folder}/edges-{number}")
        # Finished once every node leads to a single smaller one that leads nowhere.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.agg(F.count_if(F.expr("up > 1 OR up = 1 AND down = 1"))).first()[0] == 0:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
