"""Hashes of the words and word shingles of many texts at once, with numpy.

A word is a run of bytes other than space and the control characters 9 to 13 in the
UTF-8 text, after lower-casing A-Z. Words of all texts of a batch lie in one flat
array; `bounds[i]:bounds[i + 1]` are those of text i.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Texts are hashed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(texts: Sequence[str | None]) -> Iterator[slice]:
    """Consecutive slices of texts that hold about GROUP_BYTES each (one text at least)."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= GROUP_BYTES:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_places(texts: Sequence[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """(joined lower-case bytes, word starts, word ends, bounds); a NULL text has no words."""
    parts = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    data = b"\n".join([b"", *parts, b""])
    space = _SPACE[np.frombuffer(data, dtype=np.uint8)]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    text_starts = np.cumsum([1] + [len(p) + 1 for p in parts])
    return data, starts, ends, np.searchsorted(starts, text_starts)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, bounds)."""
    data, starts, ends, bounds = word_places(texts)
    data += bytes(8)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    length = (ends - starts).astype(np.uint64)
    out = mix(length + np.uint64(0x9E3779B97F4A7C15))
    left, step = np.arange(len(starts)), 0
    while len(left):
        rest = length[left] - np.uint64(8 * step)
        piece = eight[starts[left] + 8 * step]
        cut = np.where(rest < 8, (np.uint64(1) << (np.minimum(rest, 7) * np.uint64(8)).astype(np.uint64)) - np.uint64(1),
                       np.uint64(0xFFFFFFFFFFFFFFFF))
        out[left] = mix(out[left] * np.uint64(0x2545F4914F6CDD1D) + (piece & cut))
        left, step = left[rest > 8], step + 1
    return out, bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of `size` words, bounds); a text with fewer words gives one run of all its words."""
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(bounds[:-1] - new[:-1], n) + np.arange(new[-1])
    length = np.repeat(np.minimum(counts, size), n)
    out = np.zeros(new[-1], dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for j in range(size):
        out = np.where(j < length, mix(out * np.uint64(0x2545F4914F6CDD1D) + padded[first + j]), out)
    return out, new


def distinct_shingles(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    found, bounds = shingle_hashes(*word_hashes(texts), size)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        x = np.sort(found[a:b])
        out.append(x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x)
    return out
