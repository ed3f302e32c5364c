"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type, read as undirected links; self-links
    and NULL ends are ignored. Returns ``node`` and ``component`` for each node that has a
    link to another one; an empty table gives an empty table.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which finish
    after a number of rounds that is logarithmic in practice, also for long chains. The
    links never leave the executors: joins are merged, since a broadcast would pass through
    the driver, and only a count and a checksum tell that a round changed nothing. Each round
    is written to the checkpoint folder, so lost executors cost no earlier round.
    """
    ends = links.toDF("a", "b").where("a != b")
    links = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = links.distinct().checkpoint()
    state = _checksum(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _checksum(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        links.select("low", "high"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("low"))
    return (both.where("next > node").join(lowest.hint("merge"), "node")
            .select(F.col("next").alias("high"), "low").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest.hint("merge"), "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.select("high", "lowest")).distinct()
