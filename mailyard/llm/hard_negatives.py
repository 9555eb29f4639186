"""Hard negatives for contrastive training, by search in R-trees over the vectors.

For an anchor and one of its positives (the rows of its label that score highest), hard
negatives are the best-scoring rows of other labels inside a window below the positive's
score. Scores are inner products of integer weights.

1. All rows are packed once, sort-tile-recursive: Spark sorts them by label and the widest
   coordinate into slabs, and tasks cut each slab into trees and each tree into leaves along
   the next coordinates. Equal rows are cut apart by id, so no group lands in one task.
2. A leaf's bounding box gives an interval for every coordinate, and so an interval for its
   inner products with a query. Boxes whose interval misses the query's score window, that hold
   no row of a wanted label, or whose upper end is below the k-th best so far are passed over;
   the rest wait in a queue, best upper end first, which all queries of a block work off
   together.
3. A task keeps one running best for each query over all trees that it reads, so few rows
   leave it; the bests of the tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.vectors import is_finite, matrix
from mailyard.session import shared_dir

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def pack_leaves(points: np.ndarray, leaf: int) -> np.ndarray:
    """The leaf number of every point: sort by the widest coordinate, cut into equal slabs, go on in each with the next."""
    pages = math.ceil(len(points) / leaf)
    cuts = min(points.shape[1], max(1, math.ceil(math.log2(pages)))) if len(points) else 0
    slabs = math.ceil(pages ** (1 / cuts)) if cuts else 1
    group = np.zeros(len(points), dtype=np.int64)
    for axis in np.argsort(-np.ptp(points, axis=0), kind="stable")[:cuts] if cuts else ():
        order = np.lexsort((points[:, axis], group))
        starts = np.searchsorted(group[order], group[order])
        held = np.bincount(group)[group[order]]
        group[order] = group[order] * slabs + (np.arange(len(points)) - starts) * slabs // held
        group = np.unique(group, return_inverse=True)[1]
    return group


class Leaves:
    """One tree's rows in leaves, with the bounding box of each leaf."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, leaf: np.ndarray):
        order = np.argsort(leaf, kind="stable")
        self.ids, self.labels, self.weights = ids[order], labels[order], weights[order]
        self.starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.ends = np.append(self.starts[1:], len(order))
        self.low, self.high = (f.reduceat(self.weights, self.starts, axis=0) for f in (np.minimum, np.maximum))
        self.least_label, self.most_label = (f.reduceat(self.labels, self.starts) for f in (np.minimum, np.maximum))


class Search:
    """The k best rows of each query inside its score window, over all trees shown to it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same_label: bool, k: int):
        self.ids, self.labels, self.weights, self.low, self.high = ids, labels, weights, low, high
        self.same_label, self.k = same_label, k
        self.best = np.zeros((3, 0), dtype=np.int64)
        self.floor = low.copy()

    def show(self, tree: Leaves) -> None:
        up, down = np.maximum(self.weights, 0), np.minimum(self.weights, 0)
        most = up @ tree.high.T + down @ tree.low.T
        least = up @ tree.low.T + down @ tree.high.T
        labels = self.labels[:, None]
        if self.same_label:
            wanted = (tree.least_label <= labels) & (labels <= tree.most_label)
        else:
            wanted = (tree.least_label != labels) | (labels != tree.most_label)
        wanted &= (most >= self.low[:, None]) & (least <= self.high[:, None])
        queue = np.argsort(np.where(wanted, -most, 1 - most.min()), axis=1, kind="stable")
        done, step = 0, 1
        while done < queue.shape[1]:
            boxes = queue[:, done : done + step]
            upper, open_ = (np.take_along_axis(x, boxes, axis=1) for x in (most, wanted))
            query, turn = np.nonzero(open_ & (upper >= self.floor[:, None]))
            if not len(query):
                break  # the queue only gets worse
            self._visit(tree, query, boxes[query, turn])
            done, step = done + step, 2 * step

    def _visit(self, tree: Leaves, query: np.ndarray, box: np.ndarray) -> None:
        order = np.argsort(box, kind="stable")
        query, box = query[order], box[order]
        found = [self.best]
        for asked in np.split(np.arange(len(box)), np.flatnonzero(np.diff(box)) + 1):
            rows, asking = slice(tree.starts[box[asked[0]]], tree.ends[box[asked[0]]]), query[asked]
            score = self.weights[asking] @ tree.weights[rows].T
            fits = (score >= self.floor[asking, None]) & (score <= self.high[asking, None])
            at, row = np.nonzero(fits)
            asking, row, score = asking[at], row + rows.start, score[at, row]
            kept = ((tree.labels[row] == self.labels[asking]) == self.same_label) & (tree.ids[row] != self.ids[asking])
            found.append(np.stack([asking[kept], score[kept].astype(np.int64), tree.ids[row[kept]]]))
        query, score, ids = np.concatenate(found, axis=1)
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.best = np.stack([query, score, ids])[:, place < self.k]


def _exact(weights: np.ndarray, largest: float) -> np.ndarray:
    """Integer weights as floats where all sums stay exact, which numpy multiplies much faster."""
    return weights.astype(np.float64 if largest < 2**53 else np.int64)


def packed_trees(rows: DataFrame, tree_rows: int = 2048, leaf_rows: int = 64) -> DataFrame:
    """rows (vec_id, label_key, weights) with the number of their tree and leaf, written to the shared folder."""
    spread = (rows.select(F.posexplode("weights")).groupBy("pos").agg((F.max("col").cast("double") - F.min("col")).alias("spread"))
              .orderBy(F.desc("spread"), "pos").first())
    axis = F.coalesce(F.get("weights", F.lit(spread["pos"] if spread else 0)), F.lit(0))
    order = ["label_key", "__axis", "vec_id"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, rest = 0, None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= tree_rows:
                yield packed(rest.iloc[:tree_rows], tree)
                rest, tree = rest.iloc[tree_rows:], tree + 1
        if rest is not None and len(rest):
            yield packed(rest, tree)

    def packed(some: pd.DataFrame, tree: int) -> pd.DataFrame:
        return some.assign(tree=tree + some["slab"].astype("int64") * 2**32, leaf=pack_leaves(matrix(some["weights"], np.int64), leaf_rows))

    sorted_rows = (rows.withColumn("__axis", axis).repartitionByRange(*order).sortWithinPartitions(*order)
                   .select(F.spark_partition_id().alias("slab"), *rows.columns))
    return (sorted_rows.mapInPandas(run, "slab int, vec_id long, label_key long, weights array<long>, tree long, leaf long")
            .drop("slab").checkpoint())


def best_in_windows(trees: DataFrame, queries: DataFrame, same_label: bool, k: int, query_block: int = 8192,
                    parts: int = 12, part_rows: int = 4_000_000) -> DataFrame:
    """(anchor_id, positive_id, vec_id, score, rank): the k best rows of `trees` for each query, ties to the smaller vec_id.

    queries: anchor_id, positive_id (together unique), label_key, weights, low, high. Rows of the
    query's own label count, or only those of others. Blocks of queries meet all trees, which are
    dealt over `parts` tasks, and over more where a part would exceed `part_rows`.
    """
    n, asked = trees.count(), queries.count()
    parts, blocks = max(parts, math.ceil(n / part_rows)), max(1, math.ceil(asked / query_block))
    each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own_block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)).cast("int")
    nothing = F.lit(0).cast("long")
    sides = queries.select("anchor_id", "positive_id", "label_key", "weights", "low", "high", F.lit(-1).cast("long").alias("tree"),
                           nothing.alias("leaf"), own_block.alias("block"), each_part.alias("part"))
    sides = sides.unionByName(trees.select(
        F.col("vec_id").alias("anchor_id"), nothing.alias("positive_id"), "label_key", "weights", nothing.alias("low"), nothing.alias("high"),
        "tree", "leaf", each_block.alias("block"), F.pmod(F.xxhash64("tree"), F.lit(parts)).cast("int").alias("part")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search, positives = None, None
        for number, rows in _runs(batches, "tree"):
            weights = matrix(rows["weights"], np.int64)
            ids, labels = rows["anchor_id"].to_numpy(), rows["label_key"].to_numpy()
            if number == -1:
                positives = rows["positive_id"].to_numpy()
                search = Search(ids, labels, weights, rows["low"].to_numpy(), rows["high"].to_numpy(), same_label, k)
            elif search is not None:
                width = max(weights.shape[1], search.weights.shape[1])
                mine, other = (np.pad(w, ((0, 0), (0, width - w.shape[1]))) for w in (search.weights, weights))
                largest = float(np.abs(mine).max(initial=0)) * float(np.abs(other).max(initial=0)) * width
                search.weights = _exact(mine, largest)
                search.show(Leaves(ids, labels, _exact(other, largest), rows["leaf"].to_numpy()))
        if search is not None:
            query, score, vec = search.best
            yield pd.DataFrame({"anchor_id": search.ids[query], "positive_id": positives[query], "vec_id": vec, "score": score})

    found = (sides.withColumn("slot", F.col("block") * parts + F.col("part")).repartitionById(parts * blocks, "slot")
             .sortWithinPartitions("tree").mapInPandas(run, "anchor_id long, positive_id long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows with equal keys, of batches sorted by key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(np.diff(values)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if held and held[0][key].iat[0] != values[a]:
                yield held[0][key].iat[0], pd.concat(held)
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield held[0][key].iat[0], pd.concat(held)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: Sequence[int] = (50, 95),
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors has vec_id, embedding and label; rows where `is_anchor` holds are the anchors. A
    component x weighs floor(scale * x). An anchor's positives are the `positives` other rows of
    its label with the highest scores; of each, the `negatives` best rows of other labels are
    returned whose score lies between the two percentages of the positive's. All are fewer where
    there are no more, ties go to the smaller vec_id, and a positive without any negative gives
    no row. Rows take no part whose vec_id, label or vector is NULL, or whose vector is empty or
    holds NULL or non-finite components. A missing component of a shorter vector weighs 0. Of rows
    that repeat a vec_id, one is used. Other columns are ignored, whatever their names.
    """
    shared_dir(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    row = F.struct(F.xxhash64("label").alias("label_key"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                   F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("weights"))
    rows = (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    trees = packed_trees(rows.drop("anchor"))
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label_key", "weights")
    near = best_in_windows(trees, anchors.select("*", F.col("anchor_id").alias("positive_id"), F.lit(LOWEST).alias("low"),
                                                 F.lit(HIGHEST).alias("high")), same_label=True, k=positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.lit(p) * F.col("positive_score") for p in percent)
    # The least and the greatest whole score inside the window.
    windows = near.select("anchor_id", "positive_id", (-_floor_hundredth(-low)).alias("low"), _floor_hundredth(high).alias("high"))
    found = best_in_windows(trees, anchors.join(windows, "anchor_id"), same_label=False, k=negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _floor_hundredth(x: Column) -> Column:
    """floor(x / 100) of whole numbers, exact to about 2**59."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")
