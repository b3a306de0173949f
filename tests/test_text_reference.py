"""Text columns checked against plain-Python implementations of the same rules on real descriptions."""

import re

import pandas as pd

from roadpulse.functions.text import KEYWORD_FAMILIES, THEME_PATTERNS
from roadpulse.operators import enrich


def _normalize(d):
    if d is None or d.strip() == "":
        return ""
    s = re.sub(r"\[LOCATION\]|\[PERSON\]|\[PHONE\]", " ", d)
    s = re.sub(r"(?:http|www)\S*", " ", s, flags=re.ASCII)
    s = re.sub(r"\S+@\S+", " ", s, flags=re.ASCII)
    s = re.sub(r"[^\x00-\x7F]", "", s)
    s = s.lower()
    s = re.sub(r"[^A-Za-z0-9_\s-]", " ", s, flags=re.ASCII)
    return re.sub(r"\s+", " ", s, flags=re.ASCII).strip()


def test_normalize_and_flags_match_python(spark, sf01):
    from roadpulse.plans.catalog import catalog
    cur = catalog(spark, sf01).current()
    got = enrich.enrich(cur).select("incident_id", "desc_normalized", "desc_word_count",
                                    *[f"desc_{f}" for f in KEYWORD_FAMILIES]).toPandas().set_index("incident_id")
    src = cur.select("incident_id", "description").toPandas().set_index("incident_id")
    for iid, d in src.description.items():
        n = _normalize(None if pd.isna(d) else d)
        row = got.loc[iid]
        assert row.desc_normalized == n, (iid, d)
        assert row.desc_word_count == (0 if n == "" else len(n.split(" ")))
        for fam, words in KEYWORD_FAMILIES.items():
            assert row[f"desc_{fam}"] == int(n != "" and any(w in n for w in words))


def test_theme_flags_match_python(spark, sf01):
    from roadpulse.plans.catalog import catalog
    cat = catalog(spark, sf01)
    flags = cat.text_flags().toPandas().set_index("incident_id")
    src = cat.current().select("incident_id", "description").toPandas().set_index("incident_id")
    for iid, d in src.description.items():
        t = "" if pd.isna(d) else d.lower()
        row = flags.loc[iid]
        for name, pat in THEME_PATTERNS.items():
            assert row[name] == int(re.search(pat, t, flags=re.ASCII) is not None), (iid, name, d)
        assert row.desc_word_count == len(t.split())
