"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``edges`` (``u``, ``v``).

    Edges have no direction; repeated ones, loops and nulls do no harm.  Each step ends in the shared
    checkpoint folder, so a lost executor repeats one step at most.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.dropna().select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    edges, seen = nodes.where("u > v"), None
    while True:
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = nodes.select(F.col("v").alias("u")).union(nodes.select("u")).distinct().join(edges, "u", "left")
    return roots.select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
