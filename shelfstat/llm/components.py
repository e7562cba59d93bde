"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.session import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return (
        both.join(lowest, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (
        edges.join(lowest, "u")
        .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        .select("e.*")
        .where("u <> v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; the component is its smallest id.

    Null ids and self links are ignored; an empty link table gives an empty
    result. Each round rewrites the links on the executors and stores them in
    the shared folder; only a count and a checksum reach the driver. Minima
    are combined before the shuffle and hubs are joined, not gathered, so a
    node with very many links is no bottleneck.
    """
    given = edges.where("a is not null and b is not null")
    links = given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    current, seen = stage(links.distinct(), "links"), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen = mark
        current = stage(_small_star(_large_star(current)), "links")
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
