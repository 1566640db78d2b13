"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` (a, b), the least node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the least node that it knows. The number of links never grows, and
    the number of turns grows with the logarithm of the longest path. Each turn is one stored table.
    Loops, repeated links and links with a NULL end are allowed and change nothing, except
    that a node with only a loop is returned as its own component.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = stored(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a")).distinct()
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct(), "components")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
