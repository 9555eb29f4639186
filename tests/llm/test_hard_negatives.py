"""Hard negatives against brute force over made-up vectors, unusable ones included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyard.llm.hard_negatives import LOWEST, Leaves, Search, hard_negatives, pack_leaves

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def _rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    points = [centres[i % 12] + draw.normal(size=8) * 0.4 for i in range(900)] + [centres[0]] * 300
    rows = [(i, v.tolist(), i % 4 if i % 9 else None, "x") for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    return rows + [(2000 + i, v, 1, None) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1, None), (3000, [1.0] * 8, 77, "alone")]


def _expected(rows, every, percent=(50, 95)):
    good = {r[0]: (r[2], np.floor(256 * np.pad(np.array(r[1]), (0, 8 - len(r[1])))).astype(int)) for r in rows
            if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])}
    out = set()
    for anchor, (label, a) in good.items():
        if anchor % every:
            continue
        score = {v: int(a @ w) for v, (_, w) in good.items() if v != anchor}
        for positive in sorted((v for v in score if good[v][0] == label), key=lambda v: (-score[v], v))[:5]:
            p = score[positive]
            fits = [v for v in score if good[v][0] != label and percent[0] * p <= 100 * score[v] <= percent[1] * p]
            for rank, v in enumerate(sorted(fits, key=lambda v: (-score[v], v))[:3], 1):
                out.add((anchor, positive, rank, v, p, score[v]))
    return out


def test_hard_negatives_match_brute_force(spark):
    rows = _rows()
    frame = spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 25 == 0).collect()]
    assert len(found) > 300 and len(found) == len(set(found)) and set(found) == _expected(rows, 25)


@pytest.mark.parametrize("same_label", [True, False])
def test_search_over_several_trees_keeps_the_best(same_label):
    draw = np.random.default_rng(5)
    points, labels = draw.integers(-50, 50, size=(3000, 6)), draw.integers(0, 3, size=3000)
    search = Search(np.arange(40), labels[:40], points[:40], np.full(40, 200 if not same_label else LOWEST), np.full(40, 9000), same_label, 4)
    for part in np.array_split(np.arange(3000), 4):
        leaf = pack_leaves(points[part], 16)
        assert np.bincount(leaf).max() <= 17
        search.show(Leaves(part, labels[part], points[part], leaf))
    for q in range(40):
        fits = [(-int(s), i) for i, s in enumerate(points @ points[q]) if i != q and (labels[i] == labels[q]) == same_label
                and (same_label or s >= 200) and s <= 9000]
        mine = search.best[:, search.best[0] == q]
        assert [(-s, i) for s, i in zip(mine[1], mine[2], strict=True)] == sorted(fits)[:4]


def test_boxes_below_the_best_are_passed_over():
    points = np.repeat(np.arange(1000)[:, None], 2, axis=1)
    search = Search(np.array([-1]), np.array([0]), np.array([[1, 1]]), np.array([LOWEST]), np.array([10**6]), True, 3)
    seen = []
    search._visit = lambda tree, query, box, visit=search._visit: (seen.extend(box), visit(tree, query, box))
    search.show(Leaves(np.arange(1000), np.zeros(1000, dtype=int), points, np.arange(1000) // 10))
    assert search.best[2].tolist() == [999, 998, 997] and len(seen) == 1


def test_no_rows_and_unusable_rows(spark):
    for rows in ([], [(1, None, None, None)] * 2, [(50, [1.0], 1, None)]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
