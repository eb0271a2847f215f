"""Connected components of an edge list, as alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.runs import stage


def _min_neighbour_star(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours v of each node u that pass `keep` to the smallest node around u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(stage(least), "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, root): the smallest node reachable from each node that has an edge.

    `edges` has two long columns a and b.  Every round replaces the edges by stars around
    smaller nodes (first towards larger neighbours, then towards smaller ones), which
    keeps components whole, never adds edges, and settles in a number of rounds that grows
    with the logarithm of the longest path.  Degrees are reduced by map-side aggregation
    and joins that Spark can split, so a node with very many links is no hot task.
    Nulls and self-links are ignored; an empty edge list gives an empty result.
    """
    a, b = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    down = stage(edges.where("a <> b").select(a, b).distinct())
    seen = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stage(_min_neighbour_star(both, F.col("v") > F.col("u")).where("u <> v").distinct())
        own = large.groupBy("u").agg(F.min("v").alias("v"))
        down = stage(_min_neighbour_star(large, F.col("v") != F.col("m")).union(own).where("u <> v").distinct())
        state = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
