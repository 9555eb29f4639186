"""Near-duplicate documents by word shingles: sketch, band, verify on full sets.

1. Every document is sketched by rounds of hashed bin placement: in each round every
   shingle throws itself into one of the bins, and a bin keeps the smallest value of
   the first round that reached it. After as many rounds as bins, a second run of
   rounds sends all shingles to one bin each, so every coordinate fills. Two sketches
   agree in a coordinate with the probability of the sets' Jaccard similarity.
2. Documents with equal shingle sets become one node. Nodes that agree in all rows of
   a band meet, and those that meet compare their sketches: where so many coordinates agree
   as nearly all true links have, they belong to one candidate cluster. So documents that
   only share a template meet now and then but form no cluster.
3. Inside a cluster, every pair of nodes is verified on the full shingle sets, in
   blocks of bounded size: a block pair is one matrix product, and only a spanning
   forest of its links leaves the task, never all pairs.
4. Connected components of the verified links are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.frames import map_groups
from mailyard.llm.words import distinct_shingles, mix, text_groups
from mailyard.operators.components import connected_components
from mailyard.session import shared_dir

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of `size` coordinates per set; sets lie in `values` between their bounds. Empty sets stay unfilled."""
    n = len(bounds) - 1
    out = np.full(n * size, _EMPTY)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for turn in range(2 * size):
        if not len(values):
            break
        h = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(out, owner * size + place, np.uint64(turn << 32) | (h & np.uint64(0xFFFFFFFF)))
        alive = np.unique(owner)
        filled = np.zeros(n, dtype=bool)
        filled[alive] = (out.reshape(n, size)[alive] != _EMPTY).all(axis=1)
        if filled.any():
            left = ~filled[owner]
            values, owner = values[left], owner[left]
    return out.reshape(n, size)


def least_agreement(percent: int, size: int) -> int:
    """Coordinates in which two sketches of `size` agree at least, but for about one in 30,000 pairs at `percent` similarity."""
    share = percent / 100
    return math.floor(size * share - 4 * math.sqrt(size * share * (1 - share)))


def sketch_forest(sketches: np.ndarray, side: np.ndarray, apart: bool, least: int) -> tuple[list[int], list[int]]:
    """Edges that connect the rows whose sketches agree in `least` coordinates; if `apart`, only rows of different sides link.

    Each row is compared with those only that nothing is connected to yet.
    """
    src, dst = [], []
    fresh = np.arange(len(sketches))
    while len(fresh):
        queue, fresh = [fresh[0]], fresh[1:]
        while queue and len(fresh):
            at = queue.pop()
            near = (sketches[fresh] == sketches[at]).sum(axis=1) >= least
            if apart:
                near &= side[fresh] != side[at]
            found = fresh[near].tolist()
            src += [at] * len(found)
            dst += found
            queue += found
            fresh = fresh[~near]
    return src, dst


def near_copies(docs: DataFrame, words: int = 2, percent: int = 80, bands: int = 32, rows: int = 6,
                block: int = 256) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Documents link when 100 * |A ∩ B| >= percent * |A ∪ B| for their sets of distinct
    `words`-word shingles (a shorter text is one shingle). component_id is the smallest
    doc_id reachable over links and kept marks the one document of a component that has it.
    NULL, empty and blank texts have no shingles and link with nothing. Rows that repeat
    a doc_id share one component. Rows without doc_id are kept and have no component.
    A pair at exactly 80% is missed with a probability of about 6e-5 by the default bands,
    less if the pair is also connected through others.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch["text"].tolist()):
                some = batch.iloc[part]
                sets = distinct_shingles(some["text"].tolist(), words)
                counts = np.array([len(s) for s in sets])
                bounds = np.concatenate([[0], np.cumsum(counts)])
                flat = np.concatenate(sets)
                coords = sketch(flat, bounds, bands * rows).reshape(len(sets), bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
                for r in range(rows):
                    keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + coords[:, :, r])
                # One byte of each coordinate is enough to estimate how similar two sets are.
                short = mix(coords.reshape(len(sets), bands * rows)).astype(np.uint8)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(flat + np.uint64(seed)))]) for seed in (1, 2)]
                ids = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "n_shingles": counts, "set_a": ids[0],
                                    "set_b": ids[1], "bands": list(keys.view(np.int64)), "sketch": [row.tobytes() for row in short]})

    found = source.mapInPandas(sketches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary").checkpoint()
    sets = found.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    nodes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    members = sets.join(nodes, ["set_a", "set_b"])
    alike = _alike(members.where(F.col("doc_id") == F.col("node")).select("node", "bands", "sketch"), least_agreement(percent, bands * rows))
    clusters = connected_components(alike)
    links = _verified(source, clusters, words, percent, block)
    copies = members.select(F.col("node").alias("src"), F.col("doc_id").alias("dst")).where("src <> dst")
    joined = connected_components(links.unionByName(copies))
    return (found.join(joined, found["doc_id"] == joined["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _alike(nodes: DataFrame, least: int, block: int = 4096) -> DataFrame:
    """(src, dst): nodes that share a band and agree in `least` coordinates, as edges that connect them."""
    met = nodes.select("node", F.explode("bands").alias("band"))
    sizes = (met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("band", F.ceil(F.col("n") / F.lit(block)).cast("int").alias("blocks")))
    placed = (met.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .join(nodes.select("node", "sketch"), "node"))

    def forest(group: pd.DataFrame) -> pd.DataFrame | None:
        sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(len(group), -1)
        src, dst = sketch_forest(sketches, group["block"].to_numpy(), group["low"].iat[0] != group["high"].iat[0], least)
        node = group["node"].to_numpy()
        return pd.DataFrame({"src": node[src], "dst": node[dst]}) if src else None

    return map_groups(placed, ["band", "low", "high"], forest, "src long, dst long").distinct()


def _verified(source: DataFrame, clusters: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """(src, dst): links that connect what true links connect, found on the full shingle sets."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch["text"].tolist()):
                some = batch.iloc[part]
                sets = distinct_shingles(some["text"].tolist(), words)
                yield some.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])

    full = (source.join(placed, source["doc_id"] == placed["node"])
            .select("node", "component", "blocks", "block", "text")
            .mapInPandas(shingled, "node long, component long, blocks int, block int, shingles binary"))
    pairs = (full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "component", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "shingles"))

    def forest(group: pd.DataFrame) -> pd.DataFrame | None:
        if len(group) < 2:
            return None
        group = group.sort_values("node")
        node, side = group["node"].to_numpy(), group["block"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        size = np.array([len(s) for s in sets])
        shared = common_counts(sets)
        linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        if group["low"].iat[0] != group["high"].iat[0]:
            linked &= side[:, None] != side[None, :]
        src, dst = spanning_forest(linked)
        return pd.DataFrame({"src": node[src], "dst": node[dst]})

    return map_groups(pairs, ["component", "low", "high"], forest, "src long, dst long")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two of some sorted distinct arrays."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1
    keep = often[column]
    column, owner = (np.cumsum(often) - 1)[column[keep]], owner[keep]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 8192
    ends = np.searchsorted(column, np.arange(0, int(often.sum()) + width, width))
    for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        held = np.zeros((len(sets), min(width, int(often.sum()) - k * width)), dtype=np.float32)
        held[owner[a:b], column[a:b] - k * width] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def spanning_forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Edges that connect what the symmetric boolean matrix connects."""
    src, dst = [], []
    fresh = np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        if not fresh[start]:
            continue
        fresh[start], queue = False, [start]
        while queue:
            at = queue.pop()
            for to in np.flatnonzero(linked[at] & fresh):
                fresh[to] = False
                src.append(at)
                dst.append(int(to))
                queue.append(int(to))
    return src, dst
