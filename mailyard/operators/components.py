"""Connected components of an undirected graph given as an edge DataFrame.

Every round ties each node's larger neighbours to its smallest neighbour (a large
star), then each node's smaller neighbours to the smallest of them (a small star).
Distances shrink by a constant factor per round, so a chain of n nodes settles in
about log n rounds; rounds go on until the edges no longer change, without a limit.
Minima are aggregated before the shuffle, so a node with very many neighbours costs
one row per input partition, and they travel to the edges of such a node, so that no
task gets all of them. The edges of each round are checkpointed to the
session's shared folder, which bounds the lineage and survives lost executors; the
driver reads one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.skew import join_hot_keys
from mailyard.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge to another; component = smallest node id in it.

    Edges with a NULL end and edges from a node to itself are ignored.
    """
    shared_dir(edges.sparkSession)
    pairs = (edges.select(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("low") < F.col("high")))
             .distinct().checkpoint())
    before = _fingerprint(pairs)
    while True:
        pairs = _small_star(_large_star(pairs, before[0]).checkpoint(), before[0]).checkpoint()
        now = _fingerprint(pairs)
        if now == before:
            break
        before = now
    centres = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)


def _large_star(pairs: DataFrame, edges: int) -> DataFrame:
    least = (pairs.select("low", F.col("low").alias("other"), F.lit(1).alias("edge"))
             .unionByName(pairs.select(F.col("high").alias("low"), F.col("low").alias("other"), F.lit(0).alias("edge")))
             .groupBy("low").agg(F.min("other").alias("least"), F.sum("edge").alias("edges")))
    return join_hot_keys(pairs, least, "low", "edges", edges).select(F.col("least").alias("low"), "high").distinct()


def _small_star(pairs: DataFrame, edges: int) -> DataFrame:
    least = pairs.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("edges"))
    moved = (join_hot_keys(pairs, least, "high", "edges", edges).where(F.col("low") != F.col("least"))
             .select(F.col("least").alias("low"), F.col("low").alias("high")))
    return moved.unionByName(least.select(F.col("least").alias("low"), "high")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first())
