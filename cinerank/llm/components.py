"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinerank.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter.
    Returns ``id`` and ``component`` for every id in it, one row each.

    Each pass points all larger neighbours of an id to its smallest one, then
    does the same among the smaller neighbours, until every id points straight
    to the smallest of its component. The passes grow with the logarithm of
    the graph's width. Only minima are gathered per id, never neighbour lists.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(nearest, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        links = materialize(inner)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
