"""Pack documents into fixed-length token sequences by dominance reduction and best fit.

Documents are tokenized once, and those longer than a sequence are cut. How to pack
depends only on how many pieces of each length there are, so the plan is made from that
bounded table. First, pieces are fixed in sets that provably dominate every other way to
use a sequence for them: some best packing has these sets, and what is left is a smaller
problem of the same kind. The rest is packed by best fit, longest pieces first. Spark then
numbers the pieces of each length and gives every number its place.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.frames import numbered
from mailyard.session import shared_dir

# How a byte-level BPE vocabulary of this family splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The splitter gives up on far longer runs of white space; these are encoded as the one piece that they are.
_LONG_SPACE = re.compile(r"\s{5000,}")


def added_tokens(vocabulary: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(Path(vocabulary).read_text(encoding="utf-8")).get("added_tokens", ())}


def token_ids(model: tiktoken.Encoding, text: str, added: dict[str, int]) -> list[int]:
    """Token ids of a text; where it holds an added token as text, that is the token."""
    if not any(token in text for token in added):
        return ordinary_ids(model, text)
    parts = re.split("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")", text)
    return [i for n, part in enumerate(parts) for i in ([added[part]] if n % 2 else ordinary_ids(model, part))]


def ordinary_ids(model: tiktoken.Encoding, text: str) -> list[int]:
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last white space before a word belongs to what follows.
        end = run.end() - (run.end() < len(text))
        ids += model.encode_ordinary(text[at : run.start()])
        ids += model._encode_single_piece(text[run.start() : end])
        at = end
    return ids + model.encode_ordinary(text[at:])


def dominating_sets(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) of sequences that some best packing has; their pieces are taken off `counts`.

    For the longest piece j with room r beside it: a piece k beside j dominates when no other
    pieces that fit the room hold more than k, since whatever else lay beside j can move to
    k's place. That is so when k fills the room, when two pieces never fit it, or when three
    never fit and no two hold more than k.
    """
    fixed = []
    for j in range(capacity, 0, -1):
        while counts[j]:
            room = capacity - j
            counts[j] -= 1
            rest = np.flatnonzero(counts[: room + 1])
            counts[j] += 1
            if not len(rest):
                fixed.append((int(counts[j]), (j,)))
                counts[j] = 0
                continue
            k = int(rest[-1])
            least = np.repeat(rest[:3], np.minimum(counts[rest[:3]] - (rest[:3] == j), 3))[:3]
            if k < room and len(least) > 1 and least[:2].sum() <= room:
                if len(least) > 2 and least.sum() <= room:
                    break
                other = np.searchsorted(rest, room - rest, side="right") - 1
                pairs = [a + rest[b] for a, b in zip(rest, other, strict=True) if b >= 0 and (rest[b] != a or counts[a] - (a == j) > 1)]
                if pairs and max(pairs) > k:
                    break
            times = int(counts[j] // 2 if k == j else min(counts[j], counts[k]))
            fixed.append((times, (j, k)))
            counts[j] -= times
            counts[k] -= times
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) of sequences for all pieces in `counts`: longest first, each where it leaves least room."""
    rooms: list[int] = []
    held: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def add(times: int, lengths: tuple[int, ...], room: int) -> None:
        if room not in held:
            insort(rooms, room)
        held.setdefault(room, []).append((times, lengths))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if times := left // each:
                    add(times, (length,) * each, capacity - each * length)
                    left -= times * each
                if left:
                    add(1, (length,) * left, capacity - left * length)
                    left = 0
                continue
            room = rooms[at]
            times, lengths = held[room].pop()
            if not held[room]:
                del held[room]
                rooms.pop(at)
            used = min(times, left)
            if times > used:
                add(times - used, lengths, room)
            add(used, (*lengths, length), room - length)
            left -= used
    return [x for sets in held.values() for x in sets]


def places(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """(length, first, sequence, offset): from number `first` on, pieces of a length go to `offset` of
    `sequence` and those after it, up to the next row's first."""
    counts = counts.copy()
    rows, used, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for times, lengths in [*dominating_sets(counts, capacity), *best_fit(counts, capacity)]:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def pieces(docs: DataFrame, ranks: str, added: dict[str, int], capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, row): the token ids of every text, then id 0, cut to `capacity`.

    Only the first piece of a long document is shorter than a sequence.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.value.splitlines())}
        model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*token_ids(model, text or "", added), 0], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for n, (a, b) in enumerate(zip((0, *ends), ends, strict=False)):
                    rows.append((doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
            .withColumn("row", F.monotonically_increasing_id()))


def packed(docs: DataFrame, ranks: str | None = None, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    `ranks` is a byte-level BPE vocabulary as ranks, by default byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names; the .json file beside it names its added tokens. NULL and empty texts are the single id 0. Rows that repeat a doc_id
    are packed each. Pieces lie without gaps from offset 0 of their sequence.
    """
    shared_dir(docs.sparkSession)
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = pieces(docs, ranks, added_tokens(str(Path(ranks).with_suffix(".json"))), capacity).checkpoint()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    plan = places(counts, capacity)
    begins = np.searchsorted(plan["length"], np.arange(capacity + 2))
    shared = docs.sparkSession.sparkContext.broadcast((plan["first"].to_numpy(), plan["sequence"].to_numpy(), plan["offset"].to_numpy(), begins))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, sequence, offset, begins = shared.value
        for batch in batches:
            at = np.empty(len(batch), dtype=np.int64)
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            for n in np.unique(length):
                mine = length == n
                at[mine] = begins[n] + np.searchsorted(first[begins[n] : begins[n + 1]], number[mine], side="right") - 1
            yield batch.drop(columns=["number"]).assign(sequence_id=sequence[at] + number - first[at], offset=offset[at])

    # Parts of about a million pieces, also of the one length that most pieces of long documents have.
    return (numbered(cut, ["length"], "row", "number", max(512, int(counts.max()) // 1_000_000)).select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInPandas(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
