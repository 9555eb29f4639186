"""Vector operators against brute force over made-up vectors, unusable ones included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mailyard.llm.cap_links import cap_links
from mailyard.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<double>, label int"


def _vectors():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 32))
    near = [c + draw.normal(size=32) * 0.15 for c in centres for _ in range(5)]
    rows = [(i, v.tolist(), None if i % 50 == 7 else i % 2) for i, v in enumerate([*near, *[near[0]] * 40])]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_links_match_brute_force(spark):
    rows = _vectors()
    found = {r.vec_id: r for r in cap_links(spark.createDataFrame(rows, SCHEMA), codes=16, block=16).collect()}
    good = [r for r in rows if r[0] < 1000]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.93
    for i, (vec, _, label) in enumerate(good):
        want = sum(near[i, j] and i != j and label is not None and good[j][2] == label for j in range(len(good)))
        assert found[vec].n_links == want, vec
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert cap_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_scores_match_brute_force(spark):
    rows = _vectors()
    frame = spark.createDataFrame(rows, SCHEMA)
    found = top_scores(frame, F.col("vec_id") % 20 == 0, k=5, query_block=8, candidate_block=50).collect()
    good = [(r[0], np.floor(64 * np.array(r[1])).astype(int)) for r in rows if r[0] < 1000] + [(1002, np.zeros(32, dtype=int))]
    want = set()
    for query, q in good:
        if query % 20 == 0:
            best = sorted((-int(q @ v), vec) for vec, v in good if vec != query)[:5]
            want |= {(query, rank, vec, -score) for rank, (score, vec) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert top_scores(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_top_scores_of_sparse_vectors_with_ties(spark):
    draw = np.random.default_rng(3)
    rows = [(i, (draw.integers(-2, 3, size=40) * (draw.random(40) < 0.1) / 4).tolist(), 0) for i in range(300)]
    found = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 9, k=7, scale=4).collect()
    x = np.floor(4 * np.array([r[1] for r in rows])).astype(int)
    want = {(q, rank, vec, -less) for q in range(9)
            for rank, (less, vec) in enumerate(sorted((-int(x[q] @ x[v]), v) for v in range(300) if v != q)[:7], 1)}
    assert {tuple(r) for r in found} == want
