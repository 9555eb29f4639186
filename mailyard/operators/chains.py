"""Lengths of chains in a forest given as links from each node to the one before it.

Every round lets each unfinished node jump to where the node it points at points, so
the distance covered doubles and a chain of n links takes about log n rounds, without a
limit. Nodes that have reached the start of their chain leave the join, so the start of
a large tree is no hot key. Rounds are checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import shared_dir


def chain_lengths(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, length) for every src: the number of links from it to the start of its chain.

    Each src has one link, and links form no cycle.
    """
    shared_dir(links.sparkSession)
    chains = links.select(F.col(src).alias("node"), F.col(dst).alias("at"), F.lit(1).cast("bigint").alias("length"),
                          F.lit(False).alias("done")).checkpoint()
    while not chains.where(~F.col("done")).isEmpty():
        ahead = chains.select(F.col("node").alias("at"), F.col("at").alias("next"), F.col("length").alias("more"),
                              F.col("done").alias("last"))
        moved = chains.where(~F.col("done")).join(ahead, "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            F.coalesce("last", F.lit(True)).alias("done"))
        chains = chains.where("done").unionByName(moved).checkpoint()
    return chains.select("node", "length")
