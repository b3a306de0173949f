"""Text operators against plain brute-force versions, on small corpora with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from roadpulse.llm import context_mixing, decontamination, license_scan, line_runs, near_duplicates, quality_rules
from roadpulse.llm.components import connected_components
from roadpulse.llm.hashing import hash_words
from tests.llm.corpus import SCHEMA, documents, words

FOLD = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_dont_depend_on_the_surroundings():
    import pyarrow as pa
    one, _ = hash_words(pa.array(["Alpha beta"]))
    many, bounds = hash_words(pa.array([None, "x", "  beta\talpha ", "", "y" * 3_000_000 + " beta"]))
    assert bounds.tolist() == [0, 0, 1, 3, 3, 5]
    assert many[1] == one[1] and many[2] == one[0] and many[4] == one[1]


def test_components_are_the_smallest_node_reachable(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, 51), (53, 52), (51, 50), (7, 7), (None, 3), (100, 60), (60, 80)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50, 52: 52, 53: 52, 60: 60, 80: 60, 100: 60}


def _groups(rows, size, percent):
    """Brute force: the smallest id that links lead to, over all pairs."""
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall((text or "").translate(FOLD))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both * 100 >= percent * (len(a) + len(sets[j]) - both):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = defaultdict(lambda: 10**9)
    for (i, *_), p in zip(rows, part, strict=True):
        least[p] = min(least[p], i)
    return Counter((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part, strict=True))


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    found = near_duplicates.near_duplicates(docs, shingle_words=size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == _groups(documents(), size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_edited_more_and_less_match_all_pairs(spark):
    """One text with one to nine words changed: some copies are linked, others only share most lists."""
    rng = random.Random(4)
    base, rows = words(rng, 150), []
    for i in range(120):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            copy[at] = f"edit{rng.randrange(40)}"
        rows.append((i, " ".join(copy), None, "", 0))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4).collect()
    expected = _groups(rows, 4, 80)
    assert 5 < len({c for *_, c in expected}) < 115
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_one_of_each_group_stays(docs, nothing):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    least = {c for _, _, c in _groups(documents(), 5, 80)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least)
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_contamination_matches_plain_search(spark, docs, nothing):
    rows = documents()
    items = [(1, " ".join(rows[2][1].split()[3:20])), (10, "Two, WORDS!"), (10, "Two, WORDS!"), (2, None), (3, "..."), (None, "one"), (4, rows[2][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    normal = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        w = normal.findall((text or "").translate(FOLD)) if i is not None else []
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    want = Counter()
    for i, text, *_ in rows:
        w = normal.findall((text or "").translate(FOLD))
        hits = [(k, n, windows[tuple(w[k:k + n])]) for n in {len(x) for x in windows} for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in windows]
        want[i, len(w), len({x for k, n, _ in hits for x in range(k, k + n)}), tuple(sorted({x for _, _, ids in hits for x in ids}))] += 1
    found = decontamination.find_contamination(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == want
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert sum(len(normal.findall(texts[r.doc_id][s.begin:s.end].translate(FOLD))) for s in r.spans) == r.n_hit
    assert decontamination.find_contamination(docs, bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    assert decontamination.find_contamination(nothing, bench).count() == 0
    for size in (1, 7):  # smaller than most items
        assert Counter(map(str, decontamination.find_contamination(docs, bench, part_words=size).collect())) == Counter(map(str, found))


def test_a_benchmark_of_many_words_is_searched_whole(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(3000)]
    docs = spark.createDataFrame([(i, f"so {items[i][1]} on") for i in (0, 1500, 2999)] + [(5, "w0x1 w0x2")], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {
        0: (40, ["0"]), 1500: (40, ["1500"]), 2999: (40, ["2999"]), 5: (0, [])}


def test_quality_counts_match_plain_ones(docs, nothing):
    want = Counter()
    for i, text, *_ in documents():
        text = text or ""
        w = WORD.findall(text)
        n = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {x for k in range(len(w) - 2) if n[tuple(w[k:k + 3])] > 1 for x in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
             len(w) < 50 or 2 * len(again) > len(w)] += 1
    found = quality_rules.judge_documents(docs)
    assert Counter(tuple(r)[:-1] for r in found.collect()) == want
    assert found.filter("base_failed and kept").count() == 0
    assert quality_rules.judge_documents(nothing).count() == 0


def test_rule_order_doesnt_change_what_is_rejected(docs):
    from pyspark.sql import functions as F
    rules = quality_rules.LENGTH_AND_REPETITION | quality_rules.FORM
    together = docs.filter(quality_rules.rejected_by(docs, rules).isNull()).count()
    alone = F.lit(False)
    for rule in rules.values():
        alone = alone | rule(F.col("text"))
    assert together == docs.filter(~alone).count() > 0


def test_repeated_line_runs_match_all_pairs(docs, nothing):
    rows = {r[0]: [(k, tuple(x.split())) for k, x in enumerate((r[1] or "").split("\n")) if x.split()] for r in documents()}
    places = [(i, k) for i in sorted(rows) for k in range(len(rows[i]))]
    by_line = defaultdict(list)
    for i, k in places:
        by_line[rows[i][k][1]].append((i, k))
    want = {i: set() for i in rows}
    for i, k in places:
        a = rows[i]
        for j, m in by_line[a[k][1]]:
            if (j, m) >= (i, k):
                break
            b, n = rows[j], 0
            if k and m and a[k - 1][1] == b[m - 1][1]:
                continue
            while k + n < len(a) and m + n < len(b) and a[k + n][1] == b[m + n][1]:
                n += 1
            if sum(len(x) for _, x in a[k:k + n]) >= 20:
                want[i] |= set(range(a[k][0], a[k + n - 1][0] + 1))
    found = line_runs.delete_repeated_runs(docs, min_words=20).collect()
    assert len(found) == len(documents())
    texts = {r[0]: r[1] for r in documents()}
    for r in found:
        assert set(r.deleted) == want[r.doc_id]
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in want[r.doc_id]))
    assert line_runs.delete_repeated_runs(nothing).count() == 0


def test_license_notices_are_found_in_place(spark):
    filler = "mita suneba " * 40
    rows = [(1, f"{filler}\nReleased under the MIT License.\n{filler}", "mit-short"), (2, f"{filler} ALL RIGHTS RESERVED", "all-rights-reserved"),
            (3, license_scan.NOTICES["apache-2.0"] + filler, "apache-2.0"), (4, filler, None), (5, None, None), (6, "", None), (7, "all rights", None)]
    found = license_scan.scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    by_doc = defaultdict(set)
    for r in found:
        by_doc[r.doc_id].add(r.license)
        place = rows[r.doc_id - 1][1][r.begin:r.end]
        assert place.lower().split()[0].strip(".") == license_scan.NOTICES[r.license].lower().split()[0]
    for i, _, name in rows:
        assert (name in by_doc[i]) if name else not by_doc[i]


def test_every_planted_short_notice_is_retrieved(spark):
    rows = [(i, f"{'mi to su ' * (i % 13)}{'ba ' * (i % 4)}All rights reserved.{' ne ba su' * (i % 11)}") for i in range(400)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("license = 'all-rights-reserved'").select("doc_id").distinct().count() >= 398


def test_model_scores(spark, docs, nothing):
    from pyspark.sql import functions as F
    import math
    found = context_mixing.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 0), "learn").collect()
    tokens = lambda t: [*WORD.findall((t or "").translate(FOLD)), ""]
    n = Counter(w for i, t, *_ in documents() if i % 3 for w in tokens(t))
    texts = {r[0]: r[1] for r in documents()}
    assert len(found) == len(documents())
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(n[w] > 0 for w in own), sum(n.values()))
        assert r.base_score == pytest.approx(sum(math.log10((n[w] + 1) / (sum(n.values()) + len(n) + 1)) for w in own))
        assert r.score < 0
    held_out = [r for r in found if r.doc_id % 3 == 0 and r.n_bytes > 200 and "x" * 99 not in texts[r.doc_id]]
    assert max(r.bits_per_byte for r in held_out) < 4  # letters of this corpus alone take more
    assert context_mixing.score_texts(nothing.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_a_notice_after_a_part_of_itself_is_found(spark):
    gpl = license_scan.NOTICES["gpl"]
    rows = [(1, f"Foo is distributed under the terms of the GNU General Public License. {gpl}"), (2, f"{gpl}. {gpl}. {gpl}"),
            (3, " ".join(gpl.split()[14:] + gpl.split()[:14]))]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"gpl": gpl}).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 2, 2, 3]
    assert all(rows[r.doc_id - 1][1][r.begin:r.end] == gpl and r.containment == 1 for r in found if r.doc_id < 3)


def test_edited_short_notices_are_found(spark):
    """Every notice with one word changed or up to three added at one place, as long as 0.8 of its shingles stay."""
    rng = random.Random(5)
    pool = [f"{a}{b}" for a in "bdfgkl" for b in "aeiou"]
    notices = {f"n{n}": " ".join(rng.sample(pool, n)) for n in (12, 14, 17, 18, 30)}
    rows, want = [], set()
    for name, text in notices.items():
        own = text.split()
        parts = {tuple(own[i:i + 3]) for i in range(len(own) - 2)}
        for at in range(len(own) + 1):
            for added, gone in ((["zu"], 1), (["zu"], 0), (["zu", "zo"], 0), (["zu", "zo", "zi"], 0)):
                edited = own[:at] + added + own[at + gone:]
                if len(parts & {tuple(edited[i:i + 3]) for i in range(len(edited) - 2)}) >= 0.8 * len(parts):
                    want.add((len(rows), name))
                rows.append((len(rows), " ".join(["mita"] * 9 + edited + ["suneba"] * 9)))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert len(found) == len(want) > 100 and {(r.doc_id, r.license) for r in found} == want


def test_usual_wordings_have_one_notice_each(spark):
    free = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    rows = [("Licensed under the MIT License.", "mit-named"), ("Licensed under CC BY-SA 4.0.", "cc-by-sa-4.0-code"),
            ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc-4.0-long"),
            ("// SPDX-License-Identifier: GPL-2.0-or-later", "spdx-gpl-2.0-or-later"), ("# SPDX-License-Identifier: Zlib", "spdx"),
            (free.format("Lesser General Public License"), "lgpl"), (license_scan.NOTICES["unlicense"], "unlicense"),
            (license_scan.NOTICES["agpl"], "agpl"), (license_scan.NOTICES["gpl-2.0"], "gpl-2.0"), (license_scan.NOTICES["apache-2.0"], "apache-2.0")]
    docs = spark.createDataFrame([(i, f"mita suneba\n{t}\nba to mi") for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (_, name) in enumerate(rows)]


def _scores(learned, texts):
    """Log10 probabilities by a model of the learned texts, without Spark."""
    import numpy as np
    starts, predictors = context_mixing.spell(learned + texts)
    known, full, without, places = starts[len(learned)], [], [], []
    for keys in predictors:
        own, at = np.unique(keys, return_inverse=True)
        n = np.bincount(at[:known], minlength=len(own))
        full.append(context_mixing.answer(own, n))
        without.append(context_mixing.answer(own, n, 1))
        places.append(at)
    model = context_mixing.model_of([context_mixing.fit(without, [p[:known] for p in places])])
    return model.log10(full, places, starts)[len(learned):]


def test_text_probabilities_add_up():
    """All texts of up to two bytes, one by one, can't have more than all of the probability."""
    letters = [chr(a) for a in range(128) if not chr(a).isspace() and not chr(a).isupper()]
    found = _scores(["ab"] * 5 + ["ac"] * 3 + ["b", "b", ""], ["", *letters, *(a + b for a in letters for b in letters), *map(chr, range(128, 0x800))])
    assert 0.5 < (10 ** found).sum() < 1.0001


def test_word_order_counts(spark):
    import random
    rng = random.Random(4)
    line = "the old miller sold seven sacks of flour to a baker in town".split()
    mixed = [" ".join(rng.sample(line, len(line))) for _ in range(5)]
    rows = [(i, " ".join(line), True) for i in range(50)] + [(100, " ".join(line), False)] + [(101 + i, t, False) for i, t in enumerate(mixed)]
    found = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3), "learn")
    score = {r.doc_id: r.score for r in found.collect()}
    assert len(score) == len(rows) and all(score[100] > score[101 + i] + 3 for i in range(5))


def test_contexts_dont_share_counts():
    """A context keeps its own counts however many others there are."""
    import numpy as np
    _, predictors = context_mixing.spell([" ".join(f"{i:x}q{i * 7919:x}" for i in range(200_000))])
    *_, word, _ = predictors
    own, n = np.unique(word >> np.uint64(8), return_counts=True)
    starts = {f"{i:x}q{i * 7919:x}"[:k] for i in range(200_000) for k in range(len(f"{i:x}q{i * 7919:x}") + 1)}
    assert len(own) == len(starts)


def test_weights_are_learned_from_every_piece(spark, monkeypatch):
    """Each of 20 short pieces adds its eight questions a byte to what the mixed odds are corrected by."""
    seen, model_of = [], context_mixing.model_of
    monkeypatch.setattr(context_mixing, "model_of", lambda fits: seen.extend(fits) or model_of(fits))
    pieces = spark.createDataFrame([(i, 0, f"ba to {i:02d}", i != 3) for i in range(21)], "piece long, at long, text string, learn boolean")
    assert context_mixing.score_streams(pieces).count() == 21
    assert sum(hits.sum() for _, hits in seen) == 20 * len("ba to 00  ") * 8 * 2
