"""Benchmark decontamination: find benchmark passages in documents with Aho-Corasick automata."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters a-z and all characters beyond ASCII; everything else becomes a blank.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_BLANK = 32


def _parts(items: list[tuple[str, str]], window: int, size: int) -> list[tuple[tuple[str, str], ...]]:
    """The items in parts that begin ``size`` passages at most; a longer item is cut so that every passage stays whole in one piece."""
    parts, room = [[]], size
    for item, text in items:
        words = text.encode().translate(_NORMAL).split()
        begin, end = 0, max(1, len(words) - window + 1) if words else 0
        while begin < end:
            if not room:
                parts.append([])
                room = size
            n = min(room, end - begin)
            parts[-1].append((item, b" ".join(words[begin:begin + n + window - 1]).decode()))
            begin, room = begin + n, room - n
    return [tuple(p) for p in parts]


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Finds every ``window``-word piece of the items; each match gives its length in words and its item ids."""
    found = defaultdict(set)
    for item, text in items:
        words = text.encode().translate(_NORMAL).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            piece = words[i:i + window]
            found[len(piece), b" ".join(piece)].add(item)
    machine = ahocorasick.Automaton()
    for (n, piece), ids in found.items():
        machine.add_word(f" {piece.decode('latin-1')} ", (n, tuple(ids)))
    machine.make_automaton()
    return machine if found else None


def _matches(text: str, machine: ahocorasick.Automaton | None) -> list[tuple[int, int, tuple[str, ...]]]:
    """Of each passage in the text: the number of the word after it, its length in words and its item ids."""
    words = text.encode().translate(_NORMAL).split()
    if machine is None or not words:
        return []
    joined = b" " + b" ".join(words) + b" "
    matches = list(machine.iter(joined.decode("latin-1")))
    if not matches:
        return []
    last = np.searchsorted(np.flatnonzero(np.frombuffer(joined, np.uint8) == _BLANK), [end for end, _ in matches])
    return [(end, n, ids) for end, (_, (n, ids)) in zip(last.tolist(), matches, strict=True)]


def _summary(text: str, matches: list[tuple[int, int, tuple[str, ...]]]) -> tuple[int, int, list[str], list[dict]]:
    """Words, hit words, item ids and hit spans (character offsets of the original text)."""
    plain = text.encode().translate(_NORMAL)
    n_words = len(plain.split())
    if not matches:
        return n_words, 0, [], []
    last = np.array([end for end, _, _ in matches])
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, last - [n for _, n, _ in matches], 1)
    np.add.at(edge, last, -1)
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).reshape(-1, 2)
    letters = np.concatenate(([False], np.frombuffer(plain, np.uint8) != _BLANK, [False]))
    places = np.flatnonzero(np.diff(letters)).reshape(-1, 2)  # of each word, in bytes
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = np.cumsum((raw & 0xC0) != 0x80)  # characters up to each byte
    spans = [{"begin": int(chars[places[a, 0]]) - 1, "end": int(chars[places[b - 1, 1] - 1])} for a, b in turns]
    return n_words, int(hit.sum()), sorted({i for _, _, ids in matches for i in ids}), spans


def _read_again(file) -> Iterator[pa.RecordBatch]:
    file.seek(0)
    with pa.ipc.open_stream(file) as batches:
        yield from batches


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       part_words: int = 100_000) -> DataFrame:
    """Benchmark passages in each document: ``(id, n_words, n_hit, item_ids, spans)``, one row per input row.

    A passage is ``window`` consecutive words of an item, or a shorter item as a
    whole.  ``n_hit`` counts the document's words inside any passage,
    ``item_ids`` names the items, sorted as strings, and ``spans`` holds the
    character offsets ``begin`` and ``end`` of each run of such words in the
    original text.  Letters A-Z are lower-cased; punctuation and blanks separate
    words.

    Each task scans its texts with an automaton of the items.  One automaton takes
    about 3 KB of memory a word, so a benchmark of more than ``part_words`` words
    is scanned in parts of that size, one after the other, while the task keeps
    its texts in a temporary file; what the parts find is united.  Null and
    empty texts have no words, items without words or without an id are ignored,
    repeated items count once, and an empty benchmark hits nothing.  Other
    columns are ignored.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).dropna()
    known = docs.sparkSession.sparkContext.broadcast(
        _parts(sorted((r.id, r.text) for r in items.distinct().collect()), window, part_words))

    def finish(batches: Iterator[pa.RecordBatch], part: tuple[tuple[str, str], ...], earlier: dict[int, list]) -> Iterator[pa.RecordBatch]:
        machine, row = _automaton(part, window), 0
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            found = [_summary(x, earlier.get(i, []) + _matches(x, machine)) for i, x in enumerate(texts, row)]
            row += len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[k] for x in found], kind) for k, kind in enumerate((
                    pa.int64(), pa.int64(), pa.list_(pa.string()),
                    pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))))],
                names=["id", "n_words", "n_hit", "item_ids", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, last = known.value
        first = next(batches, None) if parts else None
        if first is None:
            yield from finish(batches, last, {})
            return
        with tempfile.TemporaryFile() as file:
            with pa.ipc.new_stream(file, first.schema) as out:
                out.write_batch(first)
                for batch in batches:
                    out.write_batch(batch)
            found = defaultdict(list)  # by the text's number in this task
            for part in parts:
                machine = _automaton(part, window)
                texts = (x.as_py() or "" for batch in _read_again(file) for x in batch.column(1))
                for i, text in enumerate(texts):
                    if matches := _matches(text, machine):
                        found[i] += matches
            yield from finish(_read_again(file), last, found)

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_hit long, "
                                "item_ids array<string>, spans array<struct<begin:int,end:int>>").withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns as they are; rows without an id stay."""
    hit = find_contamination(docs, benchmark, id_col, text_col, **settings).filter("n_hit > 0").select(id_col)
    return docs.join(hit, id_col, "left_anti").select(*docs.columns)
