"""Words of Arrow text columns as arrays of positions and 64-bit hashes.

Python loops over single words are far too slow for a corpus. Here a whole
batch of texts is cut into words and hashed with a few array operations on its
UTF-8 bytes. Word separators are ASCII bytes, which never occur inside a
multi-byte character, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 18     # text that is worked on at once; its arrays take a hundred times as much
BLOCK_BYTES = 1 << 18     # bytes per vectorised hashing step; longer words are hashed singly
_ODD = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a run of texts, in order; ``row`` counts from the batch's first text."""

    first_row: int          # of this run
    n_rows: int
    row: np.ndarray         # int64, the text of each word
    start: np.ndarray       # int64 byte offsets into data
    end: np.ndarray
    hash: np.ndarray        # uint64
    data: np.ndarray        # uint8, the run's bytes after case folding

    def first_word(self) -> np.ndarray:
        """Index of each text's first word, with one more entry for the end."""
        return np.searchsorted(self.row, np.arange(self.first_row, self.first_row + self.n_rows + 1))


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between white space, unchanged; and lower-cased runs of letters and digits,
# where every non-ASCII character counts as a letter.
WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
PUNCTUATION = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, dtype=np.uint64)]))


_UP = _powers(_ODD, BLOCK_BYTES)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), BLOCK_BYTES)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; the spans are sorted and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = int(np.searchsorted(end, base + BLOCK_BYTES, side="right"))
        if j == i:
            out[i] = xxhash.xxh64_intdigest(data[base:int(end[i])].tobytes())
            i += 1
            continue
        block = data[base:int(end[j - 1])].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block * _UP[:len(block)])])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * _DOWN[s] + (e - s).astype(np.uint64))
        i = j
    return out


def hash_word(word: str) -> int:
    """The hash that ``words_of`` gives the word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about SLICE_BYTES: first row, byte offsets, bytes. A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield i, offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
        i = j


def words_of(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """All words of the texts, in runs of bounded size."""
    for first, offsets, data in text_slices(texts):
        if lower:
            data = LOWER[data]
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]                       # texts lie end to end: cut words there
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = True
        ends[cuts] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        row = np.searchsorted(offsets, start, side="right") - 1 + first
        yield Words(first, len(offsets) - 1, row, start, end, hash_spans(data, start, end), data)


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two runs of words that follow each other."""
    return mix(a * np.uint64(_ODD) + b)


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive words, built by doubling; empty if there are fewer."""
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64)
    if n == 1:
        return h
    half = window_hashes(h, n // 2)
    both = join_hashes(half[:len(half) - n // 2], half[n // 2:])
    return join_hashes(both[:-1], h[n - 1:]) if n % 2 else both


def within_text(row: np.ndarray, n: int) -> np.ndarray:
    """True where a run of n words that starts there stays in one text."""
    return row[n - 1:] == row[:len(row) - n + 1] if len(row) >= n else np.zeros(0, dtype=bool)


def sliding(pick: np.ufunc, h: np.ndarray, w: int) -> np.ndarray:
    """The extremum of every w consecutive values, from spans doubled up to w."""
    best, span = h, 1
    while span * 2 <= w:
        best, span = pick(best[:-span], best[span:]), span * 2
    return best if span == w else pick(best[:len(h) - w + 1], best[w - span:])


def local_minima(h: np.ndarray, w: int, runs: np.ndarray | None = None) -> np.ndarray:
    """Winnowing: positions that hold the minimum of some w consecutive values, ties included.

    A value is such a minimum if it equals the largest of the minima of the
    runs that contain it. ``runs`` flags the runs that count, by their starts.
    """
    if len(h) < w:
        return np.zeros(0, dtype=np.int64)
    edge = np.zeros(w - 1, dtype=h.dtype)
    low = sliding(np.minimum, h, w)
    low = np.concatenate([edge, low if runs is None else np.where(runs, low, 0).astype(h.dtype), edge])
    return np.flatnonzero(sliding(np.maximum, low, w) == h)
