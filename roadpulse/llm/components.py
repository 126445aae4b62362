"""Connected components of a graph given by its links, in rounds that each cut path lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored


def _towards_least(links: DataFrame, from_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    With ``from_larger`` only neighbours above the node move, else only the node and those below it. Both keep
    components whole. A node with very many neighbours is a join key that Spark can split.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if from_larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = near.join(least, "a")
    if from_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node in ``links`` (``a``, ``b``) but the roots.

    Rounds of the two steps repeat until nothing moves. Each round is stored, so that none is computed twice.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    state = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = sums
        now = stored(_towards_least(_towards_least(now, True), False), "links")
