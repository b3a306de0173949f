"""Substring dedup: delete every passage of some words that an earlier document has, with prefix-partitioned suffix trees.

The suffixes of all texts are split by their first words.  A prefix that too many
suffixes share is made a word longer, so that every group of suffixes fits one
task.  Each group is sorted, and its longest common prefixes give the inner nodes
of its part of the suffix tree.  Those ``min_words`` deep are the repeats: all
suffixes below such a node begin with one passage, which the smallest id keeps.
Deeper branches don't change what goes, so suffixes are cut at that depth.

Most suffixes repeat nowhere, and a suffix is long.  What keeps the shuffles small:

* Texts are written once, in pieces of about ``PIECE_BYTES``, bucketed by piece.
  Every step sends a piece's results back to it without moving a text again.
* Pieces first exchange short hashes of their passages, as sorted differences of
  about two bytes each.  Only suffixes whose hash another piece has too go on.
* Within a piece, equal passages are settled at once, and one stands for all.
  However many copies a passage has, a group gets it once a piece.
* Later copies of a whole text go at once and take no part.

Answers are bits, in the order in which the piece had sent its passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import batches_of, hash_words, mix
from roadpulse.llm.tables import saved
from roadpulse.session import work_path

PIECE_BYTES = 4 << 20
#: Suffixes of a group, and hashes of a range, that one task takes at most; the actual numbers are mostly far below.
GROUP_SUFFIXES = 1_500_000
RANGE_HASHES = 4_000_000
#: Bits of a passage's hash within its range: unlike ones then meet in about one of a hundred cases, which the trees sort out.
HASH_BITS = 28
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max

_MESSAGE = "piece long, kind int, part int, data binary"
_LATER, _SEEN, _GONE = range(3)


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones: bytes that are mostly zero lie together and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _prefixes(words: np.ndarray, at: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the first word, the first two words, ... at the given places."""
    rolled = np.zeros(len(at), np.uint64)
    for k in range(longest):
        rolled = mix(rolled * _STEP + words[at + k])
        yield rolled


def _frequent_prefixes(words: np.ndarray, bounds: np.ndarray, min_words: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes of ``min_words - 1`` words at most that ``least`` suffixes of a piece share, and how many do."""
    at = np.arange(len(words))
    at = at[at + min_words <= np.repeat(bounds[1:], np.diff(bounds))]
    found, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    rolled = np.zeros(len(at), np.uint64)
    for k in range(min_words - 1):
        rolled = mix(rolled * _STEP + words[at + k])
        names, place, n = np.unique(rolled, return_inverse=True, return_counts=True)
        found.append(names[n >= least])
        counts.append(n[n >= least])
        often = n[place] >= least
        at, rolled = at[often], rolled[often]
        if not len(at):
            break
    return np.concatenate(found), np.concatenate(counts)


def _write_pieces(docs: DataFrame, min_words: int, share: float, piece_bytes: int) -> DataFrame:
    """``(piece, row, id, text, digest, prefixes)``, bucketed by piece; a piece's first row has its frequent prefixes."""
    fields = "piece long, row int, id long, text string, prefixes array<struct<prefix:long,n:long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in batches_of(batch.column(1), piece_bytes):
                text = batch.column(1).slice(i, j - i)
                words, bounds = hash_words(text, fold=False)
                found, counts = _frequent_prefixes(words, bounds, min_words, max(8, int(len(words) * share)))
                pairs = pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["prefix", "n"])
                ends = np.append(0, np.full(j - i, len(found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(j - i, piece)), pa.array(np.arange(j - i), pa.int32()), batch.column(0).slice(i, j - i), text,
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names=["piece", "row", "id", "text", "prefixes"])
                piece += 1

    spark, name = docs.sparkSession, f"pieces_{uuid.uuid4().hex}"
    (docs.mapInArrow(run, fields).withColumn("digest", F.md5("text")).write
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "piece").sortBy("piece")
     .option("path", work_path(spark, name)).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


class _Piece:
    """A piece's texts, and its distinct passages in the order of their hashes."""

    def __init__(self, texts: pa.Table, messages: pa.Table, min_words: int):
        self.min_words, self.texts = min_words, texts
        self.messages = sorted(zip(*(messages.column(c).to_pylist() for c in ("kind", "part", "data")), strict=True))
        self.words, self.bounds = hash_words(texts.column("text").combine_chunks(), fold=False)
        later = np.frombuffer(b"".join(d for kind, _, d in self.messages if kind == _LATER), np.int32)
        self.copy = np.isin(texts.column("row").to_numpy(), later)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        at = np.arange(max(0, len(self.words) - min_words + 1))
        at = at[(at + min_words <= self.bounds[owner[:len(at)] + 1]) & ~self.copy[owner[:len(at)]]]
        rolled = np.zeros(len(at), np.uint64)
        for k in range(min_words):
            rolled = rolled * _STEP + self.words[at + k]
        rolled = mix(rolled, min_words)
        order = np.argsort(rolled, kind="stable")
        self.hashes, self.at = rolled[order], at[order]
        self.first = _starts(self.hashes)
        self.hashes = self.hashes[self.first]
        self.ids = texts.column("id").to_numpy()[owner[self.at]]
        self.least = np.minimum.reduceat(self.ids, self.first) if len(self.first) else self.ids

    def ranges(self, n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Of each of ``n`` hash ranges the short hashes, ascending."""
        short = (self.hashes >> np.uint64(24)) * np.uint64(n) >> np.uint64(40 - HASH_BITS)
        part = (short >> np.uint64(HASH_BITS)).astype(np.int64)
        starts = _starts(part)
        for a, b in zip(starts, np.append(starts, len(part))[1:], strict=True):
            yield int(part[a]), (short[a:b] & np.uint64((1 << HASH_BITS) - 1)).astype(np.uint32)

    def answers(self, kind: int, sizes: Iterator[tuple[int, int]]) -> np.ndarray:
        """The bits that came back, for the passages as they were sent."""
        bits = {part: data for k, part, data in self.messages if k == kind}
        return np.concatenate([np.empty(0, bool), *(np.unpackbits(np.frombuffer(bits[part], np.uint8), count=n).astype(bool) for part, n in sizes)])

    def groups(self, ranges: int, n: int, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Of each of ``n`` groups of prefixes the numbers of the passages that other pieces seem to have."""
        seen = np.flatnonzero(self.answers(_SEEN, ((part, len(x)) for part, x in self.ranges(ranges))))
        group, open_ = np.zeros(len(seen), np.uint64), np.arange(len(seen))
        for rolled in _prefixes(self.words, self.at[self.first[seen]], self.min_words):
            group[open_] = rolled[open_]
            open_ = open_[np.isin(rolled[open_], frequent)]
            if not len(open_):
                break
        group = ((group >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        starts = _starts(group[order])
        for a, b in zip(starts, np.append(starts, len(order))[1:], strict=True):
            yield int(group[order[a]]), seen[order[a:b]]


def _message(piece: int, rows: list[tuple[int, int, bytes]]) -> pa.Table:
    kinds, parts, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array([piece] * len(rows), pa.int64()), pa.array(kinds, pa.int32()), pa.array(parts, pa.int32()), pa.array(data, pa.binary())],
                    names=["piece", "kind", "part", "data"])


def _answer(table: pa.Table, kind: int, sizes: list[int], marked: np.ndarray) -> pa.Table:
    """One row of bits for each row of ``table``, which had sent so many passages."""
    ends = np.cumsum([0, *sizes])
    data = [np.packbits(marked[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table([table.column("piece"), pa.array([kind] * len(data), pa.int32()), table.column("part"), pa.array(data, pa.binary())],
                    names=["piece", "kind", "part", "data"])


def _seen_twice(table: pa.Table) -> pa.Table:
    """Which short hashes of a range more than one piece has."""
    own = [np.cumsum(_unpacked(x, np.uint32), dtype=np.uint32) for x in table.column("data").to_pylist()]
    values = np.concatenate(own)
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    marked = np.zeros(len(values), bool)
    marked[order[1:][same]] = marked[order[:-1][same]] = True
    return _answer(table, _SEEN, [len(x) for x in own], marked)


def _repeats(table: pa.Table, min_words: int) -> pa.Table:
    """Which suffixes of a group lie below a node ``min_words`` deep that has a smaller id below it."""
    ids = [_unpacked(x, np.int64) for x in table.column("ids").to_pylist()]
    label = np.concatenate([_unpacked(x, np.uint32).reshape(min_words, -1) for x in table.column("data").to_pylist()], axis=1)
    order = np.lexsort(label[::-1])
    common = np.ones(len(order) - 1, bool)  # whether neighbours' longest common prefix reaches this word
    for word in label:
        common &= word[order[1:]] == word[order[:-1]]
    node = np.append(0, np.cumsum(~common))
    all_ids = np.concatenate(ids)
    least = np.minimum.reduceat(all_ids[order], np.flatnonzero(np.append(True, ~common)))
    marked = np.zeros(len(order), bool)
    marked[order] = all_ids[order] > least[node]
    return _answer(table, _GONE, [len(x) for x in ids], marked)


def delete_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13,
                             piece_bytes: int = PIECE_BYTES, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(id, n_words, n_removed, text)`` for every row: its text without the passages that a smaller id has.

    A passage is ``min_words`` consecutive words of one text.  A word goes if a
    passage around it is also in a text with a smaller id; what counts are the
    texts as they came.  The words left are joined by one space.  Words are what
    lies between ASCII blanks and line ends, compared as they are, by hashes.

    Ids are whole numbers.  Rows with equal ids take nothing from each other,
    and rows without an id count as the last ones.  Null and blank texts have no
    words and become empty; other columns are ignored.  The sizes of pieces and
    groups bound a task's memory and don't change the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    suffixes = size // 6 + 1  # a rough number of words
    n_ranges, n_groups = -(-suffixes // RANGE_HASHES), -(-suffixes // group_suffixes)
    pieces = _write_pieces(docs.withColumn("id", F.coalesce("id", F.lit(_LAST))), min_words, 0.5 / n_groups, piece_bytes)
    frequent = (pieces.filter("row = 0").select(F.explode("prefixes").alias("p")).groupBy("p.prefix").agg(F.sum("p.n").alias("n"))
                .filter(F.col("n") > group_suffixes).select("prefix"))
    # At most min_words * suffixes / group_suffixes prefixes are that frequent.
    frequent = spark.sparkContext.broadcast(frequent.toArrow().column(0).to_numpy().view(np.uint64))

    texts = pieces.select("piece", "row", "id", "text")
    rows = pieces.filter("text is not null").select("piece", "row", "id", "digest")
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")

    def rows_of(table: pa.Table) -> pa.Table:
        return _message(table.column("piece")[0].as_py(), [(_LATER, 0, table.column("row").to_numpy().astype(np.int32).tobytes())])

    later = saved(rows.join(first, "digest").filter("id > first").select("piece", "row").groupBy("piece").applyInArrow(rows_of, _MESSAGE), "copies")

    def send_hashes(own: pa.Table, messages: pa.Table) -> pa.Table:
        sent = ((part, np.diff(x, prepend=np.uint32(0))) for part, x in _Piece(own, messages, min_words).ranges(n_ranges))
        return _message(own.column("piece")[0].as_py() if len(own) else 0, [(_SEEN, part, _packed(x)) for part, x in sent])

    def send_suffixes(own: pa.Table, messages: pa.Table) -> pa.Table:
        piece = _Piece(own, messages, min_words)
        rows, ids = [], []
        for group, chosen in piece.groups(n_ranges, n_groups, frequent.value):
            at = piece.at[piece.first[chosen]]
            rows.append((_GONE, group, _packed(np.concatenate([piece.words[at + k].astype(np.uint32) for k in range(min_words)]))))
            ids.append(_packed(piece.least[chosen]))
        return _message(own.column("piece")[0].as_py() if len(own) else 0, rows).append_column("ids", pa.array(ids, pa.binary()))

    def delete(own: pa.Table, messages: pa.Table) -> pa.Table:
        piece = _Piece(own, messages, min_words)
        gone = np.zeros(len(piece.first), bool)
        groups = list(piece.groups(n_ranges, n_groups, frequent.value))
        if groups:
            gone[np.concatenate([x for _, x in groups])] = piece.answers(_GONE, ((group, len(x)) for group, x in groups))
        count = np.diff(np.append(piece.first, len(piece.at)))
        at = piece.at[(piece.ids > np.repeat(piece.least, count)) | np.repeat(gone, count)]
        change = np.bincount(at, minlength=len(piece.words) + 1) - np.bincount(at + min_words, minlength=len(piece.words) + 1)
        kept = np.cumsum(change)[:len(piece.words)] == 0
        n = np.diff(piece.bounds)
        kept[np.repeat(piece.copy & (n >= min_words), n)] = False
        left, removed = [], []
        for text, a, b in zip(own.column("text"), piece.bounds[:-1], piece.bounds[1:], strict=True):
            words = (text.as_py() or "").encode().split()
            removed.append(b - a - int(kept[a:b].sum()))
            left.append(b" ".join(words if not removed[-1] else [words[k] for k in np.flatnonzero(kept[a:b])]).decode())
        return pa.table([own.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                        names=["id", "n_words", "n_removed", "text"])

    def to_pieces(messages: DataFrame, step, schema: str) -> DataFrame:
        return texts.groupBy("piece").cogroup(messages.groupBy("piece")).applyInArrow(step, schema)

    seen = saved(to_pieces(later, send_hashes, _MESSAGE).groupBy("part").applyInArrow(_seen_twice, _MESSAGE), "seen")
    known = later.union(seen)
    gone = saved(to_pieces(known, send_suffixes, f"{_MESSAGE}, ids binary").groupBy("part")
                 .applyInArrow(lambda table: _repeats(table, min_words), _MESSAGE), "repeats")
    found = to_pieces(known.union(gone), delete, "id long, n_words long, n_removed long, text string")
    return found.withColumn("id", F.when(F.col("id") < _LAST, F.col("id"))).withColumnRenamed("id", id_col)
