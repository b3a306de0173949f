"""Description language by a token vote over scripts and English function words.

Each whitespace token votes for a language: Kannada or Devanagari script
tokens vote for kn / hi, Latin-script tokens vote for en.  The label is the
language with most votes (ties: en, kn, hi order); blank text is 'empty' and
text without any letter is 'unknown'.  Native string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.text import WHITESPACE_CLASS

# Language code → display label; other codes display as 'Other'.
LANGUAGE_LABELS = {"en": "English", "kn": "Kannada", "hi": "Hindi", "empty": "Empty", "unknown": "Unknown"}

SCRIPT_PATTERNS = [("en", r"[A-Za-zÀ-ɏ]"), ("kn", r"\p{InKannada}"), ("hi", r"\p{InDevanagari}")]


def language_of(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    toks = F.filter(F.split(F.coalesce(t, F.lit("")), WHITESPACE_CLASS), lambda x: x != "")
    def matcher(pattern):
        return lambda x: x.rlike(pattern)
    votes = [F.size(F.filter(toks, matcher(p))) for _, p in SCRIPT_PATTERNS]
    best = F.greatest(*[F.struct(v.alias("v"), F.lit(-i).alias("o"), F.lit(code).alias("c"))
                        for i, (v, (code, _)) in enumerate(zip(votes, SCRIPT_PATTERNS))])
    blank = t.isNull() | (F.trim(t) == "") | (F.size(toks) == 0)
    return F.when(blank, "empty").when(F.greatest(*votes) == 0, "unknown").otherwise(best["c"])


def language_label(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    m = F.create_map(*[x for k, v in LANGUAGE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[c], F.lit("Other"))
