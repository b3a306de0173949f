"""Periodic runs against a plain search, on made-up texts with planted repeats."""

from __future__ import annotations

import random

import pytest

from roadpulse.llm.periodic_runs import collapse_runs
from tests.llm.corpus import SCHEMA, documents


def _runs(w: list[bytes], min_words: int = 6) -> list[tuple[int, int, int]]:
    """Every run by comparing all words one period apart, for each period."""
    found = {}
    for p in range(1, len(w) // 4 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(min_words, 4 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[tuple]:
    rng, texts = random.Random(3), []
    for _ in range(150):
        words, letters = [], "aAbé"[:rng.randint(1, 4)]
        for _ in range(rng.randint(0, 6)):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
            words = words[:len(words) - rng.randint(0, 2)]
        texts.append(rng.choice([" ", "\n", "  ", "\t\x0b "]).join(words))
    return [(i, t, None, "clash", 9) for i, t in enumerate(texts)] + documents()


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rows = _texts()
    expected = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = _runs(words) if len(set(words)) < 2000 else []
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        expected.append((i, runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == sorted(expected)


def test_no_rows_and_too_few_periods(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert collapse_runs(nothing).columns == ["doc_id", "runs", "collapsed"]
    assert collapse_runs(nothing).count() == 0
    with pytest.raises(ValueError, match="four periods"):
        collapse_runs(nothing, repeats=3)


def test_one_word_repeated_many_times(spark):
    found = collapse_runs(spark.createDataFrame([(1, "x " * 200_000)], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(0, 200_000, 1)] and found.collapsed == "x"
