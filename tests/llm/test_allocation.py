"""Mixing, sharding, token counts, URL verdicts and the whole pipeline."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import mixing, sharding, subword_counts, url_filter
from tests.llm.corpus import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark, docs):
    keys = spark.range(20_000).select(F.when(F.col("id") < 5000, 7).otherwise(F.col("id")).alias("doc_id"))
    found = sharding.assign_shards(keys, "doc_id", [1.0, 1.0, 2.0, 0.0], rows_per_block=100).withColumn(
        "grown", sharding.shard_of(F.col("doc_id"), [1.0, 1.0, 2.0, 0.0, 1.0])).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 4)
    assert len(found) == 20_000 and all(sorted(s) == list(range(len(s))) for s in slots.values()) and 3 not in slots
    keys = {r.doc_id: r.shard for r in found}
    assert Counter(keys.values())[2] / len(keys) == pytest.approx(0.5, abs=0.02)
    assert sharding.assign_shards(docs.limit(0), "doc_id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [0.0])


def test_mix_meets_repetition_limit_and_quotas(docs):
    weights = {r.source: r for r in mixing.source_weights(docs, max_repeats=2.0).collect()}
    assert sum(r.weight for r in weights.values()) == pytest.approx(1)
    repeats = [r.quota / r.tokens for r in weights.values()]
    assert min(repeats) == pytest.approx(1) and max(repeats) == pytest.approx(2, abs=1e-6)
    uses = Counter()
    spent = defaultdict(int)
    for r in mixing.mix_sources(docs, block_tokens=500).collect():
        uses[r.doc_id, r.epoch] += 1
        spent[r.source] += r.tokens
        assert 0 <= r.position < 1
    rows = Counter(i for i, *_ in documents())
    assert {i: n for (i, e), n in uses.items() if e == 0} == rows  # every row once in the first epoch
    used = Counter(r.doc_id for r in mixing.mixed_documents(docs, block_tokens=500).collect())
    mixed = Counter()
    for (i, _), n in uses.items():
        mixed[i] += n
    assert {i: n for i, n in used.items() if rows[i] == 1} == {i: n for i, n in mixed.items() if rows[i] == 1}
    for source, r in weights.items():
        assert r.quota - 1 <= spent[source] <= r.quota + 5001  # the last document may pass the quota


def test_mix_meets_entropy_and_budget(docs):
    import math
    found = mixing.source_weights(docs, entropy=1.2, budget_tokens=1000).collect()
    assert -sum(r.weight * math.log(r.weight) for r in found) == pytest.approx(1.2, abs=1e-5)
    assert sum(r.quota for r in found) == pytest.approx(1000)
    assert mixing.mix_sources(docs.limit(0)).count() == 0 == mixing.mixed_documents(docs.limit(0)).count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_counts_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", " x", "x ", "a \n b", "\n\n a\n", "it's 's  's", "a\x1c b", "!\x1c b\u00a0 c", "<|endoftext|>", "ab <|endoftext|> cd<|endoftext|>",
           "12 345.6,7", "ÀÉ ça 漢字 🙂 ", "\t\t\tx\r\n\r\n y", "a\u2003 b \u3000", "word.\nWord,\nWORD", "x.\n\ny"]
    rows = [(1000 + i, t, None, None, 0) for i, t in enumerate(odd)]
    plain = Tokenizer.from_file(path)
    found = subword_counts.count_tokens(docs.union(spark.createDataFrame(rows, SCHEMA)), path).collect()
    texts = {r[0]: r[1] or "" for r in [*documents(), *rows]}
    assert len(found) == len(documents()) + len(rows)
    for r in found:
        assert (r.doc_id, r.n_tokens) == (r.doc_id, len(plain.encode(texts[r.doc_id], add_special_tokens=False).ids))


def test_url_rules_and_classifier(spark):
    # Made-up URLs: the unwanted ones share a word in the host.
    labelled = spark.createDataFrame([(f"http://{w}{i}.example/{i}", int(w == "spam")) for w in ("spam", "news") for i in range(30)], "url string, blocked int")
    rules = {"org/": "allow", "example.org/es/": "block", "a.org/1": "block"}
    want = {"http://x.Example.ORG/es/1?q": ("x.example.org", "/es/1", "example.org/es/", "block"), "ftp://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://a.org/12#x://y": ("a.org", "/12", "a.org/1", "block"), "http://spam99.example/5": ("spam99.example", "/5", None, "block"),
            "http://news77.example/5": ("news77.example", "/5", None, "allow"), "http://org": ("org", "", None, None), "no host": ("", "", None, None),
            None: ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(want)], "page_id int, url string, host string")
    found = url_filter.judge_urls(pages, rules, labelled).orderBy("page_id").collect()
    for r, (host, path, rule, verdict) in zip(found, want.values(), strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(pages.limit(0), rules, labelled).count() == 0


def test_pipeline_stages_keep_columns_and_bear_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline
    spark.createDataFrame([(1, documents()[8][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        now = table
        for _, stage in corpus_pipeline.STAGES:
            now = stage(spark, now, str(tmp_path))
            assert now.columns == docs.columns
        now.write.format("noop").mode("overwrite").save()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids and 8 not in ids and len(ids) < len({r[0] for r in documents()})
