"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of integer weights, one term per component that is not zero. A
task holds one block of queries and the postings of one block of candidates: for each term,
which candidates hold it and how much it weighs there. Every query scatters its terms'
postings, times its own weights, into a dense array with a score for each candidate.
Partition selection keeps the query's best of the block, and the bests of all blocks are
merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.frames import map_groups
from mailyard.llm.vectors import is_finite, matrix


def postings(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term the rows that hold it, and their weights."""
    rows = [np.flatnonzero(held) for held in weights.T]
    return [(at, weights[at, term]) for term, at in enumerate(rows)]


def scores(query: np.ndarray, posted: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Inner products of an integer row with n posted ones, exact while they fit 64 bits."""
    out = np.zeros(n, dtype=np.int64)
    for term in np.flatnonzero(query[: len(posted)]):
        at, weights = posted[term]
        out[at] += query[term] * weights
    return out


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest values, ties to the smaller place, in no order."""
    if len(found) <= k:
        return np.arange(len(found))
    least = np.partition(found, len(found) - k)[len(found) - k]
    above = np.flatnonzero(found > least)
    return np.concatenate([above, np.flatnonzero(found == least)[: k - len(above)]])


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
               query_block: int = 1024, candidate_block: int = 32768) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k other vectors with the highest scores.

    `vectors` has vec_id and embedding; rows where `is_query` holds are the queries. A
    component x weighs floor(scale * x). Ties go to the smaller vec_id; a query with fewer
    than k other vectors gets all of them. Vectors that are NULL, empty or hold NULL or
    non-finite components and rows without vec_id take no part. A missing component of a
    shorter vector weighs 0. Rows that repeat a vec_id are candidates once each.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                    F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("weights")))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, math.ceil(n / candidate_block)), max(1, math.ceil(asked / query_block))
    # A block pair holds one block of candidates and one of queries; each side goes to all blocks of the other.
    sides = rows.select("vec_id", "weights", F.lit(False).alias("query"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    sides = sides.unionByName(rows.where("asks").select(
        "vec_id", "weights", F.lit(True).alias("query"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block")))

    def searched(group: pd.DataFrame) -> pd.DataFrame | None:
        asking = group[group["query"]].drop_duplicates("vec_id")
        there = group[~group["query"]].sort_values("vec_id")
        if not len(asking) or not len(there):
            return None
        ids, weights = there["vec_id"].to_numpy(), matrix(there["weights"], np.int64)
        posted, out = postings(weights), []
        for query, row in zip(asking["vec_id"], matrix(asking["weights"], np.int64), strict=True):
            found = scores(row, posted, len(ids))
            # One more for each time that the query's own row may take a place.
            places = best(found, k + int(np.searchsorted(ids, query, "right") - np.searchsorted(ids, query)))
            places = places[ids[places] != query]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": found[places]}))
        return pd.concat(out)

    found = map_groups(sides, ["block", "query_block"], searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
