"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.common import stored


def _attach_to_least(links: DataFrame) -> DataFrame:
    """One round: larger neighbours, then all neighbours, move to the least node in reach."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")).distinct()
    down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    root = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(root, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(root.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Rounds of attaching neighbours to the least node in reach shorten paths by
    halves; the links stay in stored tables, and only a count and a checksum
    of them reach the driver.
    """
    links = stored(links.where("a <> b").select("a", "b"), "links")
    mark = None
    while True:
        links = stored(_attach_to_least(links), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
