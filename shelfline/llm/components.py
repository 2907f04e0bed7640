"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them instead of to the node.

    ``edges`` are pairs a > b. Upwards moves the larger neighbours of every node, downwards
    the smaller ones. A node's neighbours are never gathered: only their minimum is."""
    near = edges.select("a", "b")
    if upwards:
        both = near.union(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        joined = near.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.

    ``edges`` has two columns of one orderable type. Alternates two local rewrites until every
    node points at its root; the number of passes grows with the logarithm of the graph's size.
    """
    left, right = edges.columns
    now = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    mark = _mark(now)
    while mark[0]:
        now = _to_smallest(_to_smallest(now, upwards=True), upwards=False).checkpoint()
        mark, before = _mark(now), mark
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
