"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of one
    orderable type); the component is its smallest node.

    Alternates two steps until nothing changes.  The large step links each
    larger neighbour of a node to the smallest node around it; the small step
    does so for the smaller neighbours.  Each keeps what is connected connected,
    and long chains shorten by a constant factor, so few rounds are needed.
    No row ever holds a whole neighbourhood.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        after = cut_lineage(
            smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())
        # Done once every edge joins a node to a root: no target is itself a source.
        if after.select("b").join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() \
                and after.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        after.select("b", F.col("b")).distinct())
