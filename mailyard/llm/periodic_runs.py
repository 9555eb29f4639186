"""Periodic runs: stretches of a text that repeat one phrase again and again.

Seed and extend along diagonals. Where words i and i + p are equal over a stretch, the text
goes on along diagonal p, and a run that holds its period `times` times covers a minimum
stretch of its diagonal. Periods are taken in classes: every run of a class holds two copies
of some gram of that minimum length, one period apart. Grams are indexed by exact ranks, each
is paired with its next occurrence in the same document, and a pair is extended as far as
its diagonal goes. Per diagonal, pairs inside what is already covered are skipped, so a run is
walked once. The gram is at least two periods long, so its next occurrence is exactly one
smallest period away: no multiple of a period is ever reported, and neither a phrase that
comes back thousands of times nor a text of one single word makes more than one pair per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def gram_classes(words: int, times: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(first period, last period, gram length) for all periods that can run in a text of so many words."""
    first = 1
    while first * times <= words and least <= words:
        # A run of period p covers its diagonal for max(least - p, (times - 1) * p) words or more.
        gram = min(max(least - p, (times - 1) * p) for p in range(first, max(first, least // times + 1) + 1))
        yield first, max(first, gram // 2), gram
        first = max(first, gram // 2) + 1


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _same_until(ids: np.ndarray, at: int, period: int) -> int:
    """The first place from `at` on whose word differs from the one a period later, or has none there."""
    step = 64
    while at + period < len(ids):
        later = ids[at + period : at + period + step]
        differ = ids[at : at + len(later)] != later
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(later), 2 * step
    return at


def find_runs(words: Sequence[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch of words with smallest period p that no neighbouring word extends; it
    holds at least `least` words and `times` (3 or more) times its period.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    known: dict[str, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    n, found = len(ids), []
    ranks, size = ids, 1
    for first, last, gram in gram_classes(n, times, least):
        while 2 * size <= gram:
            ranks, size = _ranks(ranks[:-size] * n + ranks[size:]), 2 * size
        # Two overlapping pieces of known rank make up the gram.
        grams = ranks[: n - gram + 1] * n + ranks[gram - size : n - size + 1]
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break
        place, lag = order[:-1][again], np.diff(order)[again]
        near = (lag >= first) & (lag <= last)
        place, lag = place[near], lag[near]
        for period in np.unique(lag):
            seeds = np.sort(place[lag == period])
            at = 0
            while at < len(seeds):
                start = int(seeds[at])
                covered = _same_until(ids, start, int(period))
                length = covered - start + int(period)
                if length >= max(least, times * int(period)):
                    found.append((start, length, int(period)))
                at = int(np.searchsorted(seeds, covered))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, every run cut to its first period."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of docs (doc_id, text).

    Words are runs of characters other than space and the control characters 9 to 13, numbered
    from 0; case matters. `runs` lists (start, length, period) by start, then period, and
    `collapsed` is the text without the words that only repeat. NULL, empty and blank texts have
    no words, no runs and an empty collapsed text. Repeated rows each give their row, rows
    without doc_id keep it NULL, and other columns of docs are ignored, whatever their names.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = WORD.findall(text or "")
                runs = find_runs(words, times, least)
                out.append((len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], collapsed(words, runs)))
            yield batch[["doc_id"]].assign(**{name: [row[i] for row in out] for i, name in enumerate(("n_words", "runs", "collapsed"))})

    # As text, ids pass through pandas unchanged even beside NULL.
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id string, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document of `periodic_runs`: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the one with the smallest start, then period, is the longest. A
    document without runs has NULL in its place. Digests are lowercase hex SHA-256.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
