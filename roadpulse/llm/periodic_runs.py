"""Stretches of a text that repeat the same few words over and over, found exactly by recompression.

A run is a stretch of words with smallest period ``p`` that no neighbouring word
extends.  Its multiples of ``p`` hold the same word, so comparing each word with
the ones ``p`` and ``2 p`` further on, for positions on a grid of step ``2 p``,
finds every run of four periods; over all periods that is a harmonic sum, and
little more than linear.

How far a candidate really goes is asked of a run-length grammar of the texts.
Each level joins symbols of the level below: blocks of one repeated symbol, and
pairs whose first symbol is of one random half of the alphabet and the second of
the other.  Equal stretches are joined alike but for a few symbols at their ends.
The common extension of two places is thus found by climbing while both stand
before equal symbols and going down where they differ, in logarithmic time.

A task holds a few texts at a time, about ``TASK_BYTES``, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.hashing import batches_of, hash_words, mix

TASK_BYTES = 4 << 20
#: A grammar ends at the level with so few symbols.
_FEW = 32


class _Level:
    """Symbols of one level: where each starts, its name, and where blocks of equal neighbours start."""

    def __init__(self, start: np.ndarray, name: np.ndarray):
        self.start, self.name = start, name
        self.blocks = np.append(np.flatnonzero(np.append(True, name[1:] != name[:-1])), len(name))

    def above(self, salt: int) -> _Level:
        """Blocks become symbols named by content and length, then pairs across the two halves of the alphabet become one."""
        first = self.blocks[:-1]
        count = np.diff(self.blocks)
        start, name = self.start[first], self.name[first]
        name = np.where(count > 1, mix(name + mix(count.astype(np.uint64), 3), 4), name)
        half = (mix(name, salt) >> np.uint64(63)).astype(bool)
        joined = np.append(half[:-1] & ~half[1:], False)
        name[joined] = mix(mix(name[joined], 5) + name[1:][joined[:-1]], 6)
        kept = ~np.append(False, joined[:-1])
        return _Level(start[kept], name[kept])


def _grammar(words: np.ndarray) -> list[_Level]:
    levels = [_Level(np.arange(len(words)), words)]
    while len(levels[-1].name) > _FEW:
        levels.append(levels[-1].above(len(levels) + 10))
    return levels


def _at(level: _Level, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol that starts at each place or after it, and whether it starts there."""
    i = np.minimum(np.searchsorted(level.start, place), len(level.start) - 1)
    return i, level.start[i] == place


def _step(level: _Level, a: np.ndarray, b: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pass over the next symbols of both places if they are equal, or as many equal ones as both have there."""
    i, j = _at(level, a)[0] - back, _at(level, b)[0] - back
    same = (level.name[i] == level.name[j]) & (np.minimum(i, j) >= 0)
    i, j = i[same], j[same]
    at_i, at_j = (np.searchsorted(level.blocks, x, side="right") for x in (i, j))
    if back:
        n = np.minimum(i - level.blocks[at_i - 1], j - level.blocks[at_j - 1])
        a[same], b[same] = level.start[i - n], level.start[j - n]
    else:
        n = np.minimum(level.blocks[at_i] - i, level.blocks[at_j] - j)
        a[same], b[same] = level.start[i + n], level.start[j + n]
    return a, b, same


def _common_extension(levels: list[_Level], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words after (``back``: before) ``a`` and ``b`` are equal; the words begin and end with unique ones."""
    at, to, top = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    rising = np.arange(len(a))
    for k in range(len(levels) - 1):
        waiting, ready = rising, []
        while len(waiting):
            both = _at(levels[k + 1], at[waiting])[1] & _at(levels[k + 1], to[waiting])[1]
            ready.append(waiting[both])
            waiting = waiting[~both]
            at[waiting], to[waiting], same = _step(levels[k], at[waiting], to[waiting], back)
            waiting = waiting[same]
        rising = np.concatenate(ready) if ready else rising
        top[rising] = k + 1
    for k in range(len(levels) - 1, -1, -1):
        going = np.flatnonzero(top >= k)
        while len(going):
            at[going], to[going], same = _step(levels[k], at[going], to[going], back)
            going = going[same]
    return np.abs(at - a)


def _candidates(words: np.ndarray, longest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run may lie: three equal words one period apart, on a grid of two periods."""
    places, periods = [], []
    for p in range(1, longest // repeats + 1):
        grid = words[::p]
        same = grid[1:] == grid[:-1]
        n = len(same) // 2 * 2
        found = np.flatnonzero(same[0:n:2] & same[1:n:2])
        if len(found):
            places.append(found * (2 * p))
            periods.append(np.full(len(found), p))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def runs_of(words: np.ndarray, bounds: np.ndarray, min_words: int, repeats: int) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs, by text, start and period; text ``i`` has ``words[bounds[i]:bounds[i + 1]]``."""
    n = len(bounds) - 1
    # A unique word around each text keeps runs inside it.
    marks = mix(np.arange(n + 1, dtype=np.uint64), 7)
    apart = np.insert(words, bounds, marks)
    begin = bounds[:-1] + np.arange(1, n + 1)
    place, period = _candidates(apart, int(np.diff(bounds).max(initial=0)), repeats)
    levels = _grammar(apart) if len(place) else []
    before = _common_extension(levels, place, place + period, True) if levels else place
    after = _common_extension(levels, place, place + period, False) if levels else place
    start, length = place - before, before + after + period
    enough = length >= np.maximum(min_words, repeats * period)
    start, length, period = start[enough], length[enough], period[enough]
    # Multiples of the smallest period give the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    text = np.searchsorted(begin, start, side="right") - 1
    return text[order], (start - begin[text])[order], length[order], period[order]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, repeats: int = 4) -> DataFrame:
    """``(id, runs, collapsed)`` for every row: its periodic runs, and the text without the repeats in them.

    A run has ``min_words`` words and ``repeats`` (4 or more) periods at least;
    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and ``period``
    in words, by start and period.  ``collapsed`` keeps the first period of each
    run, unless another run drops it, and joins the words by one space.  Words
    are what lies between ASCII blanks and line ends, compared as they are.
    Null and blank texts have no runs and collapse to an empty text.  Repeated
    rows are treated alike; other columns are ignored.
    """
    if repeats < 4:
        raise ValueError("runs are found from four periods on")
    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in batches_of(batch.column(1), TASK_BYTES):
                column = batch.column(1).slice(i, j - i)
                text, *found = runs_of(*hash_words(column, fold=False), min_words, repeats)
                ends = np.searchsorted(text, np.arange(j - i + 1))
                collapsed = []
                for k, content in enumerate(column):
                    words = (content.as_py() or "").encode().split()
                    if ends[k] < ends[k + 1]:
                        kept = np.ones(len(words), bool)
                        for start, length, period in zip(*(x[ends[k]:ends[k + 1]] for x in found), strict=True):
                            kept[start + period:start + length] = False
                        words = compress(words, kept)
                    collapsed.append(b" ".join(words).decode())
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.string())],
                    names=["id", "runs", "collapsed"])

    return (docs.select(id_col, text_col)
            .mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, "
                             "runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_col))
