"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to it when their inner product passes a
threshold, that is when the vector lies in the cap around the direction. Directions are
the words of a random product code: after a random rotation the space is split into
three blocks with a small code each, and every choice of one codeword per block is a
direction. A vector's filters are listed from its block scores, and choices that cannot
reach the threshold any more are never formed. Vectors close to each other share
filters, so the vectors of every filter are compared exactly, and nothing else.

Equal vectors are one node with a weight. A filter with many vectors is dealt out in
blocks of bounded size, and a pair of blocks is one matrix product. Only link counts and
a spanning forest leave the task, never all pairs. A pair that shares several filters is
counted in the smallest of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.frames import map_groups
from mailyard.llm.near_copies import spanning_forest
from mailyard.llm.vectors import is_finite, matrix
from mailyard.operators.components import connected_components
from mailyard.session import shared_dir

BLOCKS = 3


class ProductCode:
    """size ** 3 directions for vectors of `width` components; each holds a random vector with probability share."""

    def __init__(self, width: int, size: int, share: float, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.width = max(BLOCKS, width)
        self.turn = np.linalg.qr(draw.normal(size=(self.width, self.width)))[0]
        self.cuts = np.linspace(0, self.width, BLOCKS + 1).astype(int)
        self.codes = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            code = draw.normal(size=(size, b - a))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt((b - a) / self.width))
        self.least = _cap_height(self.width, share)

    def filters(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of the directions whose cap holds each row."""
        padded = np.zeros((len(unit), self.width))
        padded[:, : unit.shape[1]] = unit
        turned = padded @ self.turn
        one, two, three = (turned[:, a:b] @ code.T for a, b, code in zip(self.cuts[:-1], self.cuts[1:], self.codes, strict=True))
        size, out = one.shape[1], []
        tops = one.max(axis=1), two.max(axis=1), three.max(axis=1)
        for x, y, z, top_x, top_y, top_z in zip(one, two, three, *tops, strict=True):
            # Only codewords that reach the threshold with the best of the other blocks are combined.
            i, j, k = (np.flatnonzero(v >= self.least - rest) for v, rest in ((x, top_y + top_z), (y, top_x + top_z), (z, top_x + top_y)))
            p, q, r = np.nonzero(x[i][:, None, None] + y[j][None, :, None] + z[k][None, None, :] >= self.least)
            out.append((i[p] * size + j[q]) * size + k[r])
        return out


def _cap_height(width: int, share: float) -> float:
    """Height above which a random unit vector's component lies with probability `share`."""
    x = np.linspace(-1, 1, 400_001)
    density = np.maximum(0, 1 - x * x) ** ((width - 3) / 2)
    above = np.cumsum(density[::-1])[::-1] / density.sum()
    return float(x[np.argmax(above <= share)])


def cap_links(vectors: DataFrame, cosine: float = 0.93, codes: int = 12, filters_each: int = 8, block: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding, label).

    Vectors link when their labels are equal and not NULL and their cosine, in double
    precision, is at least `cosine`. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable over links, and kept marks the vector that
    has it. Vectors that are NULL, empty, zero or hold NULL or non-finite components, and
    rows without vec_id, link with nothing and are kept. `filters_each` is the average
    number of filters of a vector in each of `codes` independent codes: by default about 99.5%
    of the pairs right at a cosine of 0.93 share one, and nearly all from 0.95 on.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
                        & F.exists("embedding", lambda x: x != 0))
    nodes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    n, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    # Enough directions that few vectors meet by chance; beyond about ten million vectors more are needed.
    size = max(96, math.ceil((n * filters_each / 100) ** (1 / BLOCKS)))
    families = [ProductCode(width or BLOCKS, size, filters_each / size**BLOCKS, seed) for seed in range(codes)]

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["embedding"], np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                yield batch.drop(columns="embedding").assign(
                    unit=[u.tobytes() for u in unit],
                    filters=[np.concatenate([f + i * size**BLOCKS for i, f in enumerate(each)])
                             for each in zip(*[code.filters(unit) for code in families], strict=True)])

    label = vectors.schema["label"].dataType.simpleString()
    known = nodes.mapInPandas(filtered, f"label {label}, node long, copies long, unit binary, filters array<long>").checkpoint()
    held = known.select("node", "label", F.explode("filters").alias("filter"))
    sizes = (held.groupBy("label", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / F.lit(block)).cast("int")))
    # Only filters that several vectors pass can bring two of them together, so no others travel with a vector.
    shared = held.join(sizes, ["label", "filter"])
    passed = shared.groupBy("node").agg(F.collect_list("filter").alias("filters"))
    placed = (shared
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("label_key", F.xxhash64("label"))
              .select("node", "label_key", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .join(known.select("node", "copies", "unit").join(passed, "node"), "node"))

    def compared(group: pd.DataFrame) -> pd.DataFrame | None:
        units = group["unit"].tolist()
        x = np.frombuffer(b"".join(units)).reshape(len(units), -1) if len(set(map(len, units))) == 1 else (
            matrix(pd.Series([np.frombuffer(u) for u in units]), np.float64))
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        node, copies, side = (group[c].to_numpy() for c in ("node", "copies", "block"))
        if group["low"].iat[0] != group["high"].iat[0]:
            linked &= side[:, None] != side[None, :]
        src, dst = spanning_forest(linked)
        mine = group["filter"].iat[0]
        smaller = [f[f < mine] for f in group["filters"]]
        flat = np.concatenate(smaller)
        if len(flat):
            seen, column = np.unique(flat, return_inverse=True)
            has = np.zeros((len(group), len(seen)), dtype=np.float32)
            has[np.repeat(np.arange(len(group)), [len(s) for s in smaller]), column] = 1
            linked &= has @ has.T == 0
        counts = linked @ copies
        some = counts > 0
        return pd.DataFrame({"src": np.concatenate([node[some], node[src]]), "dst": np.concatenate([node[some], node[dst]]),
                             "n": np.concatenate([counts[some], np.zeros(len(src), dtype=np.int64)])})

    found = map_groups(placed, ["label_key", "filter", "low", "high"], compared, "src long, dst long, n long").checkpoint()
    near = found.where("n > 0").groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("near"))
    joined = connected_components(found.where("n = 0"))
    result = (nodes.join(near, "node", "left").join(joined, "node", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = usable.join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
                                   & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return (linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
