"""Quality rules for documents, applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules decides how much is computed but never which documents stay.  The cascade
measures each rule on a sample and starts with those that reject the most for
their cost.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import saved

_BLANKS = " \t\n\u000b\f\r"
_SPACE, _SYMBOLS = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: what blanks, tabs and line ends separate; null has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACE))


def repeated_words(own: Column) -> Column:
    """How many of the words ``own`` lie in a window of three that occurs more than once."""
    n = F.size(own)
    windows = F.transform(F.slice(own, F.lit(1), F.greatest(n - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1), x + 3) - x))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ordered, lambda s: F.transform(F.filter(s, lambda e, i: (
            (i > 0) & (F.get(s, i - 1)["h"] == e["h"])) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))), lambda e: e["i"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(F.sort_array(again), covered))

    return _let(windows, count).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    return _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def symbols(text: Column) -> Column:
    """How many characters of ``# * $ % & | < >`` the text has."""
    return F.coalesce(F.regexp_count(text, F.lit(_SYMBOLS)), F.lit(0)).cast("long")


def few_words(text: Column) -> Column:
    """Fewer than 50 words."""
    return F.size(words(text)) < 50


def mostly_repeated_words(text: Column) -> Column:
    """More than half of the words lie in repeated three-word windows."""
    return _let(words(text), lambda w: repeated_words(w) * 100 > F.size(w) * 50)


def many_symbols(text: Column) -> Column:
    """More than one symbol for every ten words."""
    return symbols(text) * 10 > F.size(words(text))


def mostly_repeated_lines(text: Column) -> Column:
    """More than half of the lines equal an earlier one."""
    return _let(_lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))) * 2 > F.size(x))


def mostly_exclamations(text: Column) -> Column:
    """More than one exclamation or question mark for every two words."""
    return F.coalesce(F.regexp_count(text, F.lit("[!?]")), F.lit(0)) * 2 > F.size(words(text))


def odd_word_length(text: Column) -> Column:
    """An average word of under 2 or over 15 characters."""
    return _let(words(text), lambda w: F.length(F.array_join(w, "")) / F.greatest(F.size(w), F.lit(1))).between(2, 15) == F.lit(False)


#: Each rule tells from the text whether the document is to be rejected.
LENGTH_AND_REPETITION = {"few_words": few_words, "mostly_repeated_words": mostly_repeated_words}
FORM = {"many_symbols": many_symbols, "mostly_repeated_lines": mostly_repeated_lines,
        "mostly_exclamations": mostly_exclamations, "odd_word_length": odd_word_length}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]], text_col: str = "text",
                sample_rows: int = 1000) -> list[str]:
    """Names of the rules, those first that reject the most sampled documents for each second they take."""
    sample = saved(docs.select(F.col(text_col).alias("text")).sample(0.1, seed=1).limit(sample_rows), "rule-sample")
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(F.col("text")))).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def rejected_by(docs: DataFrame, rules: dict[str, Callable[[Column], Column]], text_col: str = "text",
                sample_rows: int = 1000) -> Column:
    """Name of the first rule in the cascade's order that a document breaks; null keeps it.

    Later rules aren't computed for a document that is already rejected.  Which
    documents are rejected doesn't depend on the sample, but the name can, where
    a document breaks several rules.  Null and empty texts count as texts
    without words.
    """
    found = F.lit(None).cast("string")
    for name in reversed(order_rules(docs, rules, text_col, sample_rows)):
        found = F.when(rules[name](docs[text_col]), F.lit(name)).otherwise(found)
    return found


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep.

    One row per input row: ``(id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept)``.  ``base_failed`` holds for under 50
    words, or if over half of them lie in repeated three-word windows; all other
    documents go through the cascade of the rules on form.  Null and empty texts
    have no words and fail.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))
    verdict = rejected_by(docs, FORM)
    text, own = F.col("text"), F.col("words")
    n = F.size(own).cast("long")
    return (docs.withColumn("words", words(text))
            .select(id_col, "text", n.alias("n_words"), F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
                    symbols(text).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
                    repeated_words(own).alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict.isNull()))
            .drop("text"))
