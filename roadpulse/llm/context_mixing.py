"""A byte-level language model: several context bit predictors, mixed by gated weights.

A text is its lower-cased words, each spelled byte by byte and closed by a
blank, and one more blank as its end.  Eight yes-no questions spell a byte.  For
each question, every predictor knows how often its context was followed by
either answer in the learned texts.  Contexts are the last bytes, the word so
far, and the word so far with the word before it; the last bytes run on across
blanks.  A set of weights, chosen by how much the longest contexts have seen,
mixes the predictions in the logistic domain, and a last table corrects the
result towards what was observed.

Contexts are counted by their full hash and their number isn't bounded.  Texts
are therefore cut into pieces: each piece asks for the counts of its distinct
contexts, which are gathered by ranges of the hash, and gets back the answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import mix
from roadpulse.llm.tables import saved
from roadpulse.llm.token_values import sum_values, token_counts

#: Context lengths in bytes; two more predictors see the word so far, alone and with the word before.
_ORDERS = (1, 2, 3, 4, 6)
#: Bits of the hash that deal out each predictor's contexts; longer contexts are more.
_RANGE_BITS = (2, 4, 6, 8, 9, 8, 10)
_INPUTS = len(_RANGE_BITS)
_GATES, _STEPS = 64, 33
_PIECE, _BLOCK = 1 << 20, 1 << 17
_LITTLE = np.float32(0.02)
_NO_SUMS = pa.table({"at": pa.array([], pa.int32()), "x": pa.array([], pa.float64())})


class Words:
    """Lower-cased words between ASCII white space; the empty word stands for a text's end."""

    def chunks(self, text: str) -> list[bytes]:
        return [*text.encode().lower().split(), b""]

    def tokens(self, chunk: bytes) -> list[bytes]:
        return [chunk]


def _repeated(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(starts, n)))


def spell(texts: list[str | None]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Where each text starts in the joined bytes; then for each predictor the key of every byte: 56 bits of its context's hash, and the byte."""
    streams = [b" ".join(Words().chunks(t or "")) + b" " for t in texts]
    text = np.frombuffer(b"".join(streams), np.uint8)
    lengths = np.array([len(s) for s in streams])
    starts = np.cumsum(lengths) - lengths

    def keys() -> Iterator[np.ndarray]:
        def key(context: np.ndarray, salt: int) -> np.ndarray:
            return mix(context, salt) & np.uint64(2**64 - 256) | text

        at = np.arange(len(text)) - np.repeat(starts, lengths)
        rolled = np.zeros(len(text), np.uint64)
        for k in range(1, _ORDERS[-1] + 1):
            back = np.zeros(len(text), np.uint64)
            back[k:] = text[:-k]
            rolled = rolled * np.uint64(0x100000001B3) + np.where(at >= k, back + np.uint64(1), np.uint64(0))
            if k in _ORDERS:
                yield key(rolled, 20 + k)
        first = at == 0
        first[1:] |= text[:-1] == 32
        begins = np.flatnonzero(first)
        inside = np.arange(len(text)) - _repeated(begins, begins, len(text))
        steps = mix(text.astype(np.uint64) + (inside.astype(np.uint64) << np.uint64(8)), 30)
        before = np.cumsum(steps) - steps
        word = before - _repeated(before[begins], begins, len(text))
        yield key(word, 31)
        previous = np.where(at[begins] > 0, mix(word[begins - 1], 32), np.uint64(0))
        yield key(word + _repeated(previous, begins, len(text)), 33)

    return starts, keys()


def answer(keys: np.ndarray, n: np.ndarray, less: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """What the contexts say about each of the sorted distinct ``keys``, which were learned ``n`` times.

    For each of the byte's eight bits: eighths of the log odds for the bit's own
    value, and in two bits of the second result how much the question has seen.
    ``less`` occurrences of the key itself are taken off.
    """
    odds, seen, same = np.empty((len(keys), 8), np.int8), np.zeros(len(keys), np.uint16), n
    for bit in range(8):
        node = keys >> np.uint64(bit + 1)
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        both = _repeated(np.add.reduceat(n, first), first, len(keys))
        own, asked = np.maximum(same - less, 0).astype(np.float32), np.maximum(both - less, 0)
        odds[:, bit] = np.clip(np.rint(8 * np.log((own + _LITTLE) / ((both - same).astype(np.float32) + _LITTLE))), -127, 127)
        seen |= ((asked > 0).astype(np.uint16) + (asked > 2) + (asked > 15)) << np.uint16(2 * bit)
        same = both
    return odds, seen


@dataclass
class Model:
    """The weight sets (inputs x gates), and how often answers of given mixed odds were right."""

    weights: np.ndarray
    corrections: np.ndarray

    def log10(self, answers: list[tuple[np.ndarray, np.ndarray]], places: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """The log10 probability of each text, whose bytes have their predictors' answers at ``places``."""
        total = np.zeros(len(places[0]))
        for a in range(0, len(total), _BLOCK):
            for inputs, gate in _questions(answers, [p[a:a + _BLOCK] for p in places]):
                odds = _mixed(self.weights, inputs, gate)
                # Half as mixed, half as observed for such odds.
                total[a:a + _BLOCK] += np.log10((1 / (1 + np.exp(-odds)) + np.interp(odds, np.linspace(-16, 16, _STEPS), self.corrections)) / 2)
        return np.add.reduceat(total, starts)


def _questions(answers: list[tuple[np.ndarray, np.ndarray]], places: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: the log odds by predictor, and the number of the weight set."""
    odds = [own.take(at, axis=0) for (own, _), at in zip(answers, places, strict=True)]
    seen = [own.take(at) for (_, own), at in zip(answers[-3:], places[-3:], strict=True)]
    for bit in range(8):
        gate = sum(((s >> np.uint16(2 * bit)) & np.uint16(3)).astype(np.int64) << (2 * i) for i, s in enumerate(seen))
        yield np.stack([o[:, bit] for o in odds]).astype(np.float32) / 8, gate


def _mixed(weights: np.ndarray, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
    total = np.float32(0)
    for own, x in zip(weights, inputs, strict=True):
        total = total + own.take(gate) * x
    return np.clip(total, -15.9, 15.9)


def fit(answers: list[tuple[np.ndarray, np.ndarray]], places: list[np.ndarray], rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Weights learned online from bytes whose own occurrence was taken off the counts, and how often given odds were wrong and right."""
    weights, hits = np.full((_INPUTS, _GATES), 0.25, np.float32), np.zeros((2, _STEPS))
    for turn in range(rounds + 1):
        for a in range(0, len(places[0]), _BLOCK):
            for inputs, gate in _questions(answers, [p[a:a + _BLOCK] for p in places]):
                odds = _mixed(weights, inputs, gate)
                if turn == rounds:
                    step = np.rint((odds + 16) * (_STEPS - 1) / 32).astype(np.int64)
                    own = np.bincount(step, minlength=_STEPS)
                    hits += [own[::-1], own]  # the other value had the opposite odds
                    continue
                p = 1 / (1 + np.exp(-odds))
                push = np.stack([np.bincount(gate, (1 - p) * x, _GATES) for x in inputs])
                size = np.bincount(gate, (p * (1 - p) + 0.02) * (inputs * inputs).sum(axis=0), _GATES)
                weights += (push / (size + 50)).astype(np.float32)
    return weights, hits


def model_of(fits: list[tuple[np.ndarray, np.ndarray]]) -> Model:
    """The mean of the fitted weights by number of bytes, with corrections from all fits."""
    even = 1 / (1 + np.exp(-np.linspace(-16, 16, _STEPS)))
    hits = sum((h for _, h in fits), np.zeros((2, _STEPS)))
    weights = np.average([w for w, _ in fits], axis=0, weights=[h.sum() for _, h in fits]) if hits.any() else np.full((_INPUTS, _GATES), 0.25)
    return Model(weights.astype(np.float32), (hits[1] + 20 * even) / (hits.sum(axis=0) + 20))


def _pieces(docs: DataFrame) -> DataFrame:
    """``(piece, rows)``: the rows of ``docs(id, text, learn)`` in pieces of about a megabyte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            pieces = []
            for text in batch.column(1):
                pieces.append(number)
                size += len(text.as_py() or "") + 1
                if size >= _PIECE:
                    number, size = number + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int64()), pa.array(range(len(pieces)), pa.int64()), *batch.columns],
                                             names=["piece", "at", "id", "text", "learn"])
            number, size = number + 1, 0
    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", F.coalesce("learn", F.lit(False)).alias("learn")).mapInArrow(
        run, f"piece long, at long, id {kind}, text string, learn boolean")


def _ask(piece: pa.Table) -> pa.Table:
    """The piece's distinct keys by predictor and range of the hash, and how often its learned texts have them."""
    starts, predictors = spell(piece.column("text").to_pylist())
    learned, rows = None, []
    for i, keys in enumerate(predictors):
        if learned is None:
            learned = _repeated(piece.column("learn").to_numpy().astype(bool), starts, len(keys))
        own, places = np.unique(keys, return_inverse=True)
        n = np.bincount(places, learned, len(own)).astype(np.uint32)
        part = (own >> np.uint64(64 - _RANGE_BITS[i])).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        rows += [(i << 16 | int(part[a]), own[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(first, [*first[1:], len(own)], strict=True)]
    ranges, keys, n = zip(*rows, strict=True)
    return pa.table({"piece": pa.array([piece.column("piece")[0].as_py()] * len(rows), pa.int64()), "range": pa.array(ranges, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "n": pa.array(n, pa.binary())})


def _reply(asked: pa.Table) -> pa.Table:
    """The answers to all pieces' keys of one range, and those to learn weights from: without the occurrence that asks."""
    lists = [np.frombuffer(x.as_py(), np.uint64) for x in asked.column("keys")]
    keys, places = np.unique(np.concatenate(lists), return_inverse=True)
    n = np.bincount(places, np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in asked.column("n")]), len(keys)).astype(np.int64)
    own = np.split(places, np.cumsum([len(x) for x in lists])[:-1])
    full, without = ([odds[at].tobytes() + seen[at].tobytes() for at in own] for odds, seen in (answer(keys, n, less) for less in (0, 1)))
    return pa.table({"piece": asked.column("piece"), "range": asked.column("range"),
                     "answers": pa.array(full, pa.binary()), "without": pa.array(without, pa.binary())})


def _told(piece: pa.Table, replies: pa.Table, column: str) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    """Where the piece's texts start, each predictor's answers, and which of them every byte has."""
    starts, predictors = spell(piece.column("text").to_pylist())
    places = [np.unique(keys, return_inverse=True)[1] for keys in predictors]
    parts = [[] for _ in range(_INPUTS)]
    for i, data in sorted(zip(replies.column("range").to_pylist(), replies.column(column).to_pylist(), strict=True)):
        n = len(data) // 10
        parts[i >> 16].append((np.frombuffer(data, np.int8, 8 * n).reshape(n, 8), np.frombuffer(data, np.uint16, n, 8 * n)))
    return starts, [tuple(map(np.concatenate, zip(*p, strict=True))) for p in parts], places


def score_streams(pieces: DataFrame) -> DataFrame:
    """``(piece, at, score)``: the log10 probability of each text of ``pieces(piece, at, text, learn)``.

    Counts and weights come from all learned texts.  Each piece fits weights of
    its own; the model has their mean by number of bytes.
    """
    texts = pieces.select("piece", "at", "text", "learn")
    replies = saved(texts.groupBy("piece").applyInArrow(_ask, "piece long, range int, keys binary, n binary")
                    .groupBy("range").applyInArrow(_reply, "piece long, range int, answers binary, without binary"), "context-answers")

    def learn(piece: pa.Table, told: pa.Table) -> pa.Table:
        starts, answers, places = _told(piece, told, "without")
        known = _repeated(piece.column("learn").to_numpy().astype(bool), starts, len(places[0]))
        weights, hits = fit(answers, [p[known] for p in places])
        return pa.table({"at": pa.array(range(weights.size + hits.size), pa.int32()), "x": np.concatenate([weights.ravel() * hits.sum(), hits.ravel()])})

    learned = texts.join(F.broadcast(texts.filter("learn").select("piece").distinct()), "piece", "left_semi")
    sums = (learned.groupBy("piece").cogroup(replies.select("piece", "range", "without").groupBy("piece"))
            .applyInArrow(lambda piece, told: learn(piece, told) if len(piece) else _NO_SUMS, "at int, x double")
            .groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").toArrow().column("x").to_numpy())
    weights, hits = np.split(sums, [_INPUTS * _GATES]) if len(sums) else (np.zeros(_INPUTS * _GATES), np.zeros(2 * _STEPS))
    model = model_of([(weights.reshape(_INPUTS, _GATES) / max(hits.sum(), 1), hits.reshape(2, _STEPS))])

    def score(piece: pa.Table, told: pa.Table) -> pa.Table:
        starts, answers, places = _told(piece, told, "answers")
        return pa.table({"piece": piece.column("piece"), "at": piece.column("at"), "score": pa.array(model.log10(answers, places, starts))})

    return (texts.groupBy("piece").cogroup(replies.select("piece", "range", "answers").groupBy("piece"))
            .applyInArrow(score, "piece long, at long, score double"))


def score_texts(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a word-frequency base and by the mixed model, both learned where ``learn_col`` holds.

    One row per input row: ``(id, n_bytes, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte)``.  Tokens are words and each text's end;
    ``n_known`` of them occur in the learned texts, which have ``train_tokens``.
    ``base_score`` is the log10 probability of the tokens by their frequencies
    with one added to each, ``score`` that of the mixed model for the same word
    sequence, and ``bits_per_byte`` the latter as code length per byte of text
    (null without bytes).  Null counts as an empty text, which is its end alone.
    """
    docs = saved(_pieces(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(learn_col).alias("learn"))), "text-pieces")
    counts = saved(token_counts(docs, Words()), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n_learned"), F.lit(0)), F.count_if(F.col("n_learned") > 0)).first()
    values = counts.select(
        "token", "n", F.lit(1).cast("long").alias("n_tokens"), (F.col("n_learned") > 0).cast("long").alias("n_known"),
        F.log10((F.col("n_learned") + 1) / F.lit(float(total + distinct + 1))).alias("base_score"))
    base = sum_values(docs.select(F.struct("piece", "at", "id").alias("id"), "text"), Words(), values, ["n_tokens", "n_known", "base_score"])
    return (base.select("id.*", "n_bytes", "n_tokens", "n_known", "base_score").join(score_streams(docs), ["piece", "at"])
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score", F.when(F.col("n_bytes") > 0, -F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte")))
