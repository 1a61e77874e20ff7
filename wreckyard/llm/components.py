"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); a component is its smallest node.

    Alternates two steps until all links are stars: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the component's size. Each round is a checkpoint.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.join(smallest_neighbours(both), "a").where("b > a")
        edges = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        least = smallest_neighbours(edges)
        moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct().checkpoint()
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest of each node ``a`` and the nodes it is linked to."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges``, distinct pairs with a > b, has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1 AND smaller > 0").isEmpty()
