"""Passages that documents share with earlier documents, found by collinear chaining.

1. Seeds: in every window of 12 consecutive 5-word shingles the one with the smallest
   hash is a seed, so any 16 equal words in two documents share one. Long seeds are chosen
   in the same way from 25-word shingles.
2. Every seed is joined to its first place: the document with the smallest id that has
   it. A passage in very many documents gives one match per document, not one per pair.
   Lines that are common on their own lead short seeds to many documents; long seeds lead
   to one that holds the lines together.
3. The matches of a document are chained in order with gap costs; a Fenwick tree over
   the places in the earlier document gives the best chain to extend. Finished chains are
   split at large gaps.
4. Chains are aligned word by word: from a seed on both sides the texts are followed over
   small edits, which gives the exact borders of fuzzy passages. Where a larger difference
   stops this, it starts again at the chain's next seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.llm.frames import map_groups
from mailyard.llm.words import shingle_hashes, text_groups, word_hashes, word_places
from mailyard.session import shared_dir

SEED_WORDS, LONG_SEED_WORDS = 5, 25
WINDOW = 12
#: What a matched seed adds to a chain, and what every word skipped on either side takes.
SEED_WORTH, SKIP_COST = 10.0, 0.1
#: Words beside a chain that the alignment may reach, without those that repeat earlier
#: words of their document: a run of one line has seeds only where it begins.
MARGIN = 64
#: An edit skips up to so many words, after which so many must agree.
EDIT_WORDS, SYNC_WORDS = 8, 3
_CHAINS = "array<struct<first_doc_id: long, places: binary, from_word: int, words: binary>>"


def _window_extreme(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over x[i:i + width] for every full window."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return pick(x[:-rest], x[rest:]) if rest else x


def seeds(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text number, first word) of the seeds of `size` words of texts whose word hashes lie between bounds."""
    grams, ends = shingle_hashes(words, bounds, size)
    if len(grams) < WINDOW:
        return grams[:0], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    least = _window_extreme(grams, WINDOW, np.minimum)
    least[owner[: len(least)] != owner[WINDOW - 1 :]] = 0
    padded = np.concatenate([np.zeros(WINDOW - 1, dtype=np.uint64), least, np.zeros(WINDOW - 1, dtype=np.uint64)])
    at = np.flatnonzero(_window_extreme(padded, WINDOW, np.maximum) == grams)
    again = np.zeros(len(at), dtype=bool)
    again[1:] = (grams[at[1:]] == grams[at[:-1]]) & (at[1:] - at[:-1] < WINDOW) & (owner[at[1:]] == owner[at[:-1]])
    at = at[~again]
    return grams[at], owner[at], at - ends[owner[at]]


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """The matches of every chain of two or more matches that grow on both sides without a large gap.

    Matches must be sorted by `here`, then by falling `there`.
    """
    n = len(here)
    order = {v: i + 1 for i, v in enumerate(sorted(set(there.tolist())))}
    rank = [order[v] for v in there.tolist()]
    nothing = (float("-inf"), -1)
    best = [nothing] * (len(order) + 1)
    total, before = [0.0] * n, [-1] * n
    place = (here + there).tolist()
    for i in range(n):
        top, j = nothing, rank[i] - 1
        while j > 0:
            if best[j] > top:
                top = best[j]
            j &= j - 1
        total[i] = SEED_WORTH
        if top[0] > SKIP_COST * place[i]:
            total[i] += top[0] - SKIP_COST * place[i]
            before[i] = top[1]
        mine, j = (total[i] + SKIP_COST * place[i], i), rank[i]
        while j < len(best):
            if mine > best[j]:
                best[j] = mine
            j += j & -j
    used, found = [False] * n, []
    for last in sorted(range(n), key=total.__getitem__, reverse=True):
        chain, at = [], last
        while at >= 0 and not used[at]:
            if chain and (place[chain[-1]] - place[at]) * SKIP_COST > SEED_WORTH:
                found.append(chain[::-1])
                chain = []
            used[at] = True
            chain.append(at)
            at = before[at]
        found.append(chain[::-1])
    return [c for c in found if len(c) > 1]


def surroundings(words: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of a text, widened by MARGIN words on either side that begin no repeated shingle."""
    grams, _ = shingle_hashes(words, np.array([0, len(words)]), SEED_WORDS)
    new = np.flatnonzero(~pd.Series(grams).duplicated().to_numpy())
    out = []
    for start, end in spans:
        low, high = np.searchsorted(new, start) - MARGIN, np.searchsorted(new, end) + MARGIN
        out.append((int(new[low]) if low > 0 else 0, int(new[high]) if high < len(new) else len(words)))
    return out


#: Words to skip on either side after a difference, smallest edits first.
_JUMPS = sorted(((s, t) for s in range(EDIT_WORDS + 1) for t in range(EDIT_WORDS + 1) if s + t),
                key=lambda x: (max(x), x[0] + x[1]))


def follow(a: np.ndarray, b: np.ndarray) -> int:
    """Words of a that agree with b from the start on, small edits included."""
    i = j = end = 0
    while True:
        n, step = min(len(a) - i, len(b) - j), 32
        run = 0
        while run < n:
            differ = np.flatnonzero(a[i + run : i + min(n, run + step)] != b[j + run : j + min(n, run + step)])
            if len(differ):
                run += int(differ[0])
                break
            run, step = min(n, run + step), step * 4
        i, j = i + run, j + run
        end = i if run else end
        x, y = (v[k : k + EDIT_WORDS + SYNC_WORDS].tolist() for v, k in ((a, i), (b, j)))
        hit = next(((s, t) for s, t in _JUMPS if x[s : s + SYNC_WORDS] == y[t : t + SYNC_WORDS]
                    and len(x) >= s + SYNC_WORDS and len(y) >= t + SYNC_WORDS), None)
        if not hit:
            return end
        i, j = i + hit[0], j + hit[1]


def aligned(words: np.ndarray, found: list, least_words: int) -> list[tuple[int, int, int]]:
    """(start, end, first_doc_id) of the pieces of a text that one earlier document holds in `least_words` words or more."""
    pieces = []
    for c in found:
        other, done = np.frombuffer(c["words"], dtype=np.uint64), 0
        for here, there in np.frombuffer(c["places"], dtype=np.int32).reshape(-1, 2).tolist():
            if here + SEED_WORDS <= done:
                continue
            at = there - c["from_word"]
            done = here + follow(words[here:], other[at:])
            pieces.append((here - follow(words[:here][::-1], other[:at][::-1]), done, c["first_doc_id"]))
    return [p for p in pieces if p[1] - p[0] >= least_words]


def merged(pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Touching and overlapping pieces as one; the longest piece names the earlier document."""
    out: list[list] = []
    for start, end, doc in sorted(pieces):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
            out[-1][2] = max(out[-1][2], (end - start, -doc))
        else:
            out.append([start, end, (end - start, -doc)])
    return [(a, b, -doc[1]) for a, b, doc in out]


def _with_chains(docs: DataFrame, how: str) -> DataFrame:
    """docs with `chains`: what each may share with earlier documents, and those documents' words there."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def seeded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch["text"].tolist()):
                some = batch.iloc[part]
                words, bounds = word_hashes(some["text"].tolist())
                for size in (SEED_WORDS, LONG_SEED_WORDS):
                    seed, owner, place = seeds(words, bounds, size)
                    # The lowest bit tells long seeds from short ones.
                    seed = (seed.view(np.int64) & ~1) | int(size == LONG_SEED_WORDS)
                    rows = pd.DataFrame({"seed": seed, "doc_id": some["doc_id"].to_numpy()[owner], "place": place})
                    # Places of a seed that its document has already are stored as -1 - place.
                    yield rows.assign(place=np.where(rows.duplicated(["seed", "doc_id"]), -1 - place, place))

    # Both uses of the seeds read all their columns, so that they share one exchange.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (texts.mapInPandas(seeded, "seed long, doc_id long, place int").where("seed is not null and doc_id is not null")
             .repartition(partitions, "seed"))
    first = (found.groupBy("seed").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                       F.min_by("place", F.when(F.col("place") >= 0, F.col("doc_id"))).alias("there"))
             .where(F.col("last") > F.col("first_doc_id")).drop("last"))
    # A long seed matches with its first and with its last words, so that it makes a chain on its own.
    step = F.explode(F.when(F.col("seed").bitwiseAND(1) == 1, F.array(F.lit(0), F.lit(LONG_SEED_WORDS - SEED_WORDS)))
                     .otherwise(F.array(F.lit(0))))
    matches = (found.join(first, "seed").where(F.col("doc_id") > F.col("first_doc_id"))
               .select("doc_id", "first_doc_id", F.greatest("place", -1 - F.col("place")).alias("place"), "there", step.alias("step"))
               .select("doc_id", "first_doc_id", (F.col("place") + F.col("step")).alias("place"), (F.col("there") + F.col("step")).alias("there")))

    def chained(group: pd.DataFrame) -> pd.DataFrame | None:
        here, there = group["place"].to_numpy(dtype=np.int64), group["there"].to_numpy(dtype=np.int64)
        order = np.lexsort((-there, here))
        here, there = here[order], there[order]
        found = chains(here, there)
        if not found:
            return None
        places = np.stack([here, there], axis=1).astype(np.int32)
        return pd.DataFrame({"doc_id": group["doc_id"].iat[0], "first_doc_id": group["first_doc_id"].iat[0],
                             "first_start": [there[c[0]] for c in found], "first_end": [there[c[-1]] + SEED_WORDS for c in found],
                             "places": [places[c].tobytes() for c in found]})

    links = map_groups(matches, ["doc_id", "first_doc_id"], chained,
                       "doc_id long, first_doc_id long, first_start int, first_end int, places binary").checkpoint()
    wanted = links.groupBy("first_doc_id").agg(F.collect_set(F.struct("first_start", "first_end")).alias("spans"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch["text"].tolist()):
                some = batch.iloc[part]
                words, bounds = word_hashes(some["text"].tolist())
                rows = []
                for doc, spans, a, b in zip(some["first_doc_id"], some["spans"], bounds[:-1], bounds[1:], strict=True):
                    spans = [(s["first_start"], s["first_end"]) for s in spans]
                    rows += [(doc, *span, low, words[a + low : a + high].tobytes())
                             for span, (low, high) in zip(spans, surroundings(words[a:b], spans), strict=True)]
                yield pd.DataFrame(rows, columns=["first_doc_id", "first_start", "first_end", "from_word", "words"])

    slices = (texts.join(wanted, texts["doc_id"] == wanted["first_doc_id"]).select("first_doc_id", "spans", "text")
              .mapInPandas(cut_out, "first_doc_id long, first_start int, first_end int, from_word int, words binary"))
    per_doc = (links.join(slices, ["first_doc_id", "first_start", "first_end"]).groupBy("doc_id")
               .agg(F.collect_list(F.struct("first_doc_id", "places", "from_word", "words"))
                    .cast(_CHAINS).alias("__chains")))
    return docs.join(per_doc.withColumnRenamed("doc_id", "__doc"), F.col("doc_id") == F.col("__doc"), how).drop("__doc")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, start_word, end_word, first_doc_id): every passage of at least `least_words`
    words that an earlier document (smaller doc_id) holds too, small edits included.

    Words are runs without white space, A-Z lower-cased, counted from 0; end_word is
    exclusive. NULL, empty and short texts share nothing, nor do rows without doc_id. Rows
    that repeat a doc_id are the same document.
    """
    shared_dir(docs.sparkSession)

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *piece) for doc, found in _pieces(batch, least_words) for piece in found]
            yield pd.DataFrame(rows, columns=["doc_id", "start_word", "end_word", "first_doc_id"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (_with_chains(kept, "inner")
            .mapInPandas(spans, "doc_id long, start_word int, end_word int, first_doc_id long"))


def without_repeats(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """docs with every passage that repeated_passages finds cut from its later documents.

    The first document of a passage keeps it. A document that is left without any word goes;
    documents without such passages stay as they are. Other columns are kept, and n_chars,
    where there is one, counts the characters of the new text.
    """
    shared_dir(docs.sparkSession)
    # Both halves of the result read the same shuffled rows, since both leave out rows without doc_id.
    joined = _with_chains(docs.where("doc_id is not null"), "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_cut(text, [p[:2] for p in found]) if found else text
                     for text, (_, found) in zip(batch["text"], _pieces(batch, least_words), strict=True)]
            yield pd.DataFrame({"__row": batch["__row"], "text": texts})

    touched = joined.where("__chains is not null").withColumn("__row", F.struct(*docs.columns))
    shorter = (touched.select("doc_id", "text", "__chains", "__row").mapInPandas(
        cut, T.StructType([T.StructField("__row", touched.schema["__row"].dataType), T.StructField("text", T.StringType())]))
               .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    changed = shorter.select(*[new.get(c, F.col("__row")[c]).alias(c) for c in docs.columns])
    same = joined.where("__chains is null").select(*docs.columns)
    return same.unionByName(changed).unionByName(docs.where("doc_id is null"))


def _pieces(batch: pd.DataFrame, least_words: int) -> Iterator[tuple[int, list]]:
    for part in text_groups(batch["text"].tolist()):
        some = batch.iloc[part]
        words, bounds = word_hashes(some["text"].tolist())
        for doc, found, a, b in zip(some["doc_id"], some["__chains"], bounds[:-1], bounds[1:], strict=True):
            yield doc, merged(aligned(words[a:b], found, least_words))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    _, starts, ends, _ = word_places([text])
    raw, out, at = text.encode("utf-8", "replace"), [], 0
    for a, b in spans:
        out.append(raw[at : starts[a] - 1])
        at = ends[b - 1] - 1
    return b"".join([*out, raw[at:]]).decode("utf-8", "replace")
