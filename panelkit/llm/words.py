"""Hashing the words of many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every word of a batch is hashed in a few vector
operations, so no Python code runs per word; memory is bounded by `SLICE`
bytes of text at a time however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE = 2 << 20
_SPACES = (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
# Powers of an odd multiplier for the places of a word's bytes; longer words reuse them.
_PLACES = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def batches(texts: Sequence[str | None], most_bytes: int = SLICE) -> Iterator[tuple[int, int]]:
    """(start, end) of consecutive groups of texts of about `most_bytes` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > most_bytes:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def _slices(data: bytes) -> Iterator[tuple[int, int]]:
    """Cut `data` between words into pieces of about SLICE bytes."""
    start = 0
    while start < len(data):
        end = start + SLICE
        if end < len(data):
            cut = max(data.rfind(s, start, end) for s in _SPACES)
            if cut <= start:
                later = [p for p in (data.find(s, end) for s in _SPACES) if p >= 0]
                cut = min(later, default=len(data))
            end = cut
        yield start, min(end, len(data))
        start = end


def hash_words(texts: Sequence[str | None], marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words hashes[bounds[i]:bounds[i + 1]], in order.

    With `marks_apart` every ASCII punctuation mark is a word of its own.
    """
    blobs = [text.encode("utf-8", "surrogatepass") if text else b"" for text in texts]
    data = b" ".join(blobs)
    begins = np.concatenate([[0], np.cumsum([len(b) + 1 for b in blobs])]).astype(np.int64)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in _slices(data):
        raw = np.frombuffer(data, dtype=np.uint8, count=high - low, offset=low)
        space = np.concatenate([[True], _IS_SPACE[raw], [True]])
        edge = space[:-1] | space[1:]
        if marks_apart:
            mark = np.concatenate([[False], _IS_MARK[raw], [False]])
            edge |= mark[:-1] | mark[1:]
        first = np.flatnonzero(edge & ~space[1:])
        if not len(first):
            continue
        last = np.flatnonzero(edge & ~space[:-1])
        # Bytes of words only, each with its place in its word.
        lengths = last - first
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        inside = raw[~space[1:-1]].astype(np.uint64)
        total = np.add.reduceat(inside * _PLACES[place & 4095], ends - lengths)
        starts.append(first + low)
        hashes.append(mix(total + lengths.astype(np.uint64) * _ODD))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words within a text, with bounds like `hash_words`.

    A text of fewer words has one shingle made of all its words, and a text
    without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    until = np.repeat(bounds[1:], n)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total = total * _ODD + np.where(at + j < until, padded[at + j], np.uint64(0))
    return mix(total), out_bounds
