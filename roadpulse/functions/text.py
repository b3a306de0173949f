"""Text expressions over incident descriptions, all native (regexp / string functions)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries that treat only ASCII letters, digits and underscore as word
# characters, whatever the JVM's Unicode rules for \b are.
_W = "[A-Za-z0-9_]"
WORD_START, WORD_END = f"(?<!{_W})", f"(?!{_W})"

# What normalised words consist of.  Java looks single characters up in a table, but tests ranges one after the other.
_KEPT = "abcdefghijklmnopqrstuvwxyz0123456789_-"

# The characters Python's str.split() treats as whitespace.
WHITESPACE_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
                    "\\u2028\\u2029\\u202F\\u205F\\u3000]")

# Six disruption themes matched as whole words on the lower-cased description.
THEME_PATTERNS = {
    "desc_traffic_slow": r"\b(?:slow|jam|standstill|heavy.?traffic|congestion|choked|crawling|[g]ridlock)\b",
    "desc_breakdown": r"\b(?:breakdown|break.?down|puncture|tyre|tire|wheel|stall(?:ed)?|broke(?:n)?)\b",
    "desc_waterlogging": r"\b(?:waterlog(?:ging)?|water.?log|flood(?:ing)?|rain.?water|inundat)\b",
    "desc_accident": r"\b(?:accident|collision|crash|hit|pile.?up|mishap|bang)\b",
    "desc_construction": r"\b(?:construction|repair|work(?:ing)?|digging|pipe|maintenance|laying)\b",
    "desc_road_block": r"\b(?:block(?:age)?|barricad|clos(?:ed|ure)|diverted?|diversion)\b",
}

# Words that, with a closure, mark a problem in the rebuilt high-severity rule.
PROBLEM_WORDS_PATTERN = r"\bproblem\b|\bheavy\b|\bblock\b"

# Causes that are high severity by themselves in the rebuilt rule.
HIGH_SEVERITY_CAUSES = ["accident", "water_logging", "procession", "vip_movement", "protest"]

# Eleven keyword families matched as plain substrings of the normalised text.
KEYWORD_FAMILIES = {
    "breakdown": ["breakdown", "broke", "stalled", "starting", "problem", "stopped",
                  "engine", "puncture", "tyre", "flat"],
    "accident": ["accident", "collision", "crash", "hit", "injured", "impact", "overturn"],
    "waterlogging": ["water", "waterlogging", "flood", "logging", "rain", "inundated",
                     "submerged", "woter"],
    "tree_fall": ["tree", "fall", "fallen", "branch", "uprooted"],
    "road_block": ["block", "blocked", "barricade", "closed", "diverted", "diversion", "closure"],
    "construction": ["work", "construction", "cement", "digging", "repair", "maintenance",
                     "laying", "pipe"],
    "traffic_slow": ["slow", "jam", "heavy", "congestion", "movement", "crawling",
                     "standstill", "traffic"],
    "event": ["match", "rally", "event", "festival", "procession", "protest", "stadium", "crowd"],
    "vehicle_type": ["lorry", "truck", "bus", "bmtc", "car", "auto", "tanker", "lcv", "heavy"],
    "location_ref": ["junction", "circle", "road", "flyover", "underpass", "bridge",
                     "signal", "cross"],
    "severity_high": ["major", "severe", "serious", "urgent", "critical", "emergency",
                      "blocked completely"],
}
FAMILIES = list(KEYWORD_FAMILIES)

# Stop words dropped from word and bigram frequencies.
STOP_WORDS = ["the", "a", "an", "is", "in", "at", "on", "of", "and", "to", "for", "that",
              "this", "it", "be", "with", "from", "are", "was", "were", "has", "have",
              "not", "no"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_word_regex(pattern: str) -> str:
    """Rewrite the ``\\b`` around words so that only ASCII word characters count as such; words start and end with one."""
    return re.sub(r"\\b(?=[\w(])", WORD_START, pattern).replace(r"\b", WORD_END)


def whitespace_word_count(c) -> Column:
    """Number of whitespace-separated tokens; NULL and blank text give 0."""
    toks = F.split(F.coalesce(_c(c), F.lit("")), WHITESPACE_CLASS)
    return F.size(F.filter(toks, lambda x: x != "")).cast("int")


def normalize_description(c) -> Column:
    """Normalise free text for analysis.

    Placeholders, links and mail addresses become blanks, non-ASCII characters
    are deleted, text is lower-cased, punctuation other than '-' becomes a
    blank, blank runs are squeezed and the result trimmed.  NULL or blank
    input gives ''.
    """
    d = _c(c)
    s = F.regexp_replace(d, r"\[LOCATION\]|\[PERSON\]|\[PHONE\]", " ")
    addresses = F.regexp_replace(F.regexp_replace(s, r"(?:http|www)\S*", " "), r"(?<!\S)\S+@\S+", " ")
    s = F.when(d.contains("http") | d.contains("www") | d.contains("@"), addresses).otherwise(s)  # few texts have any
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    s = F.trim(F.regexp_replace(F.lower(s), f"[^{_KEPT}]+", " "))
    blank = d.isNull() | (F.trim(d) == "")
    return F.when(blank, F.lit("")).otherwise(s)


def normalized_word_count(c) -> Column:
    s = _c(c)
    return F.when(s == "", F.lit(0)).otherwise(F.size(F.split(s, " "))).cast("int")


def keyword_flag(c, family: str) -> Column:
    t = F.coalesce(_c(c), F.lit(""))
    hit = None
    for kw in KEYWORD_FAMILIES[family]:
        h = t.contains(kw)
        hit = h if hit is None else (hit | h)
    return hit.cast("int")


def keyword_flag_columns(c) -> list[Column]:
    return [keyword_flag(c, fam).alias(f"desc_{fam}") for fam in FAMILIES]


def theme_flag(lowered, name: str) -> Column:
    return F.coalesce(_c(lowered), F.lit("")).rlike(ascii_word_regex(THEME_PATTERNS[name])).cast("int")
