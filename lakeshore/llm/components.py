"""Connected components of a large graph, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Takes ``a, b`` and returns ``node, root`` for every linked node but the roots.

    The root is the smallest node of the component.  Each round first ties the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until all components are stars; the rounds grow with the logarithm of
    the longest chain.  Null nodes, loops and repeated links are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(links.where("a <> b").select(high, low).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = cut_lineage(edges)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        others = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(others.unionByName(least.withColumnRenamed("low", "b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour and no larger one, or the reverse."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()
