"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for each node in ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to the larger
    neighbours, then to the smaller ones.  Each step aggregates before it joins, so a node with very many
    neighbours is no group in one task, and the number of edges never grows.
    """
    edges = work.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
            .where("a <> b").distinct()
        )
        after = work.keep(small)
        work.drop(edges)
        edges = after
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
