"""64-bit hashes of words and word shingles, computed on whole Arrow columns with numpy.

Hashes depend on the text alone, so every task of every run gives a word the
same number.  ``A``-``Z`` count as ``a``-``z`` unless ``fold`` is false; other
characters are compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = 0x2545F4914F6CDD1D


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(separators: bytes, folded: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of each byte: its number in a word's hash (0 between words), and whether it lies between words."""
    fold = np.arange(256, dtype=np.uint64)
    if folded:
        fold[65:91] += np.uint64(32)
    between = np.zeros(256, bool)
    between[list(separators)] = True
    return np.where(between, np.uint64(0), mix(fold, 1)), between


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_table(_PIECE)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def batches_of(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``max_bytes`` of text each, so that memory doesn't follow the batch size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start, before = stop, ends[stop - 1]


def hash_words(column: pa.Array, separators: bytes = WHITESPACE, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column, and where each text's words begin.

    Words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; null has none.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    numbers, between = _byte_values(separators, fold)
    gap = between[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = gap[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~gap)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # A piece ends where a word begins; a word longer than a piece gets a piece and a table of its own.
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _PIECE, side="right")) - 1)
        end = int(starts[j]) if j < len(starts) else len(data)
        begin = int(starts[i])
        up, down = _powers() if end - begin <= _PIECE else _power_table(end - begin)
        at = starts[i:j] - begin
        out[i:j] = np.add.reduceat(numbers[data[begin:end]] * up[:end - begin], at) * down[at]
        i = j
    return mix(out, 2), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int, separators: bytes = WHITESPACE) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    words, bounds = hash_words(column, separators)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words[k:len(words) - size + 1 + k]
    rolled = mix(rolled, size).view(np.int64)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            own = np.sort(rolled[a:b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            one = np.zeros(1, np.uint64)
            for w in words[a:b]:
                one = one * _STEP + w
            yield mix(one, int(b - a)).view(np.int64)
        else:
            yield np.empty(0, np.int64)
