"""Connected components of a graph given as an edge table, by alternating star operations.

Each round points every node at the smallest node it knows of: first each node passes its smallest neighbour
to its larger neighbours, then each node hands its smallest neighbour to the other smaller ones. The number
of rounds grows with the logarithm of the longest chain. Both steps are aggregations and joins on the node,
so a node with many neighbours is never gathered in one place, and every round is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.sources.workspace import scratch_folder, stored


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.least("low", "node").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = edges.join(least, F.col("a") == F.col("node")).where("b > low").select(F.col("b").alias("a"),
                                                                                 F.col("low").alias("b"))
    return moved.union(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node, component (its smallest node).

    `edges` has two columns of one orderable type. Edges with a NULL end or from a node to itself link
    nothing; repeated and reversed edges count once. A node without edges is not in the result.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                 scratch_folder(spark, "components"))
    before, state = None, _state(now)
    while state != before:
        now = stored(_small_star(_large_star(now)), scratch_folder(spark, "components"))
        before, state = state, _state(now)
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
