"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is the smallest node that can be reached. Links are rewired
    to ever smaller neighbours (alternating large-star and small-star steps)
    until each node hangs directly from its smallest one, which takes a number
    of steps that grows with the logarithm of the graph. Each step is
    aggregation and equi-joins, and is stored under ``spark.checkpoint.dir``.
    """
    shared_dir(links.sparkSession)  # gives checkpoints a folder
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        if not state[0]:
            break
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return links.select("node", F.col("root").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _rewired(pairs: DataFrame) -> DataFrame:
    """Adds to each ``(node, near)`` the smallest of the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    return pairs.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", F.col("root").alias("near")).unionByName(
        links.select(F.col("root").alias("node"), F.col("node").alias("near")))
    return _rewired(both).where("near > node").select(F.col("near").alias("node"), "root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select("node", F.col("root").alias("near"))
    moved = _rewired(down)
    return (moved.where("near <> root").select(F.col("near").alias("node"), "root")
            .unionByName(moved.select("node", "root")).distinct())
