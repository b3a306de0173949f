"""Deleted passages against a plain search, on made-up texts with planted repeats."""

from __future__ import annotations

import random

import pytest

from roadpulse.llm.repeated_passages import delete_repeated_passages
from tests.llm.corpus import SCHEMA, documents


def _rows() -> list[tuple]:
    """Texts that share passages of 5 to 40 words, in changing order; few different words, so that prefixes are frequent."""
    rng = random.Random(8)
    shared = [[rng.choice("abcdé") for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = documents()
    for i in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice(shared) + [rng.choice("abcdE") for _ in range(rng.randint(0, 9))]
        rows.append((rng.randrange(1000, 1100), " ".join(words), None, "clash", 9))
    return rows + [(None, rows[-1][1], None, "", 0), (None, rows[2][1] + " end", None, "", 0)]


def _expected(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(10**9 if r[0] is None else r[0], (r[1] or "").encode().split()) for r in rows]
    first: dict[tuple, int] = {}
    for i, words in texts:
        for k in range(len(words) - size + 1):
            passage = tuple(words[k:k + size])
            first[passage] = min(first.get(passage, i), i)
    out = []
    for (i, words), row in zip(texts, rows, strict=True):
        gone = {n for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < i for n in range(k, k + size)}
        out.append((row[0], len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("limits", [{}, {"piece_bytes": 2000, "group_suffixes": 300}])
@pytest.mark.parametrize("size", [13, 4])
def test_what_is_left_matches_a_plain_search(spark, size, limits):
    rows = _rows()
    found = delete_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), min_words=size, **limits)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(rows, size), key=str)


def test_no_rows(spark):
    found = delete_repeated_passages(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"] and found.count() == 0
