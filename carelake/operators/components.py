"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import hot_keys, lookup
from carelake.runtime import remove_scratch, scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` (a, b), the least node it reaches.

    Links are kept as (a, b) with a > b. Each turn hands the larger neighbours of every node to
    the least node it knows, then its smaller ones, until all links lead straight to the least
    node of their component. Their number never grows, and the turns grow with the logarithm
    of the longest path. Both steps are joins that spread a node with very many links over
    several tasks. A turn's links are stored, and those of the turn before removed.
    Links with a NULL end are left out; a node linked only with itself is its own component.
    """
    spark = links.sparkSession
    known = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    folder, edges = _stored(known)
    loops = edges.where("a = b").select("a", "b")
    first = folder
    before = None
    edges = edges.where("a > b")
    while (now := _digest(edges)) != before:
        before = now
        smallest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        centres = edges.select("b").distinct().join(smallest, "b", "left").select("b", F.coalesce("least", "b").alias("least"))
        hot = hot_keys(edges, "b")
        handed = lookup(edges, centres, "b", ["least"], hot=hot).select("a", F.col("least").alias("b")).distinct()
        new_folder, larger = _stored(handed)
        hot.unpersist()

        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hot = hot_keys(larger, "a")
        smaller = lookup(larger, least, "a", ["least"], hot=hot).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        last_folder, edges = _stored(smaller.union(least).distinct())
        hot.unpersist()
        remove_scratch(spark, new_folder)
        if folder != first:
            remove_scratch(spark, folder)
        folder = last_folder
    nodes = edges.union(edges.select("b", "b")).union(loops)
    return nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _stored(edges: DataFrame) -> tuple[str, DataFrame]:
    folder = scratch_folder(edges.sparkSession, "components")
    edges.write.parquet(folder)
    return folder, edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
