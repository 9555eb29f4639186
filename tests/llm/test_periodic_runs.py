"""Periodic runs against brute force over made-up words."""

from __future__ import annotations

import hashlib
import random

import pytest

from mailyard.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _brute(words, times, least):
    found = []
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            smaller = any(all(words[t] == words[t + q] for t in range(start, start + length - q)) for q in range(1, p))
            if i > start and length >= max(least, times * p) and not smaller:
                found.append((start, length, p))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("times", "least"), [(4, 6), (3, 5), (5, 12), (4, 1), (3, 20)])
def test_runs_match_brute_force(times, least):
    rng = random.Random(times * 100 + least)
    total = 0
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 4, 5])
        found = find_runs(words, times, least)
        assert found == _brute(words, times, least), words
        total += len(found)
    assert total > 20


def test_one_word_or_long_phrase_through_a_very_long_text():
    assert find_runs(["again"] * 300_000) == [(0, 300_000, 1)]
    assert find_runs([f"w{i % 777}" for i in range(100_000)]) == [(0, 100_000, 777)]


def test_runs_are_collapsed_and_odd_rows_kept(spark):
    texts = ["so so\tso so so so it\u00a0is. a b A b a b a b a b a end", "no loop", None, "", " \n ", "Ja ja Ja ja Ja ja Ja ja"]
    rows = [(2**60 + i, t, 1, "own") for i, t in enumerate(texts)] + [(None, "x x x x x x", 2, None), (2**60, texts[0], 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")
    found = periodic_runs(docs)
    kept = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()}
    first = (2**60, 19, ((0, 6, 1), (10, 8, 2)), "so it\u00a0is. a b A b a end")
    assert kept == {first, (2**60 + 1, 2, (), "no loop"), *((2**60 + i, 0, (), "") for i in (2, 3, 4)),
                    (2**60 + 5, 8, ((0, 8, 2),), "Ja ja"), (None, 6, ((0, 6, 1),), "x")}
    digests = {r.doc_id: tuple(r)[1:] for r in run_digests(found).collect()}
    assert found.count() == len(rows)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert digests[2**60] == (2, 10, 8, 2, 4000, sha("0,6,1\n10,8,2\n"), sha(first[3]))
    assert digests[2**60 + 2] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs(docs.limit(0)).count() == 0
