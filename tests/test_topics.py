"""Laws of the description topics, on small made-up texts."""

from roadpulse.operators.topics import topics

THEMES = ["water logging road flooded", "bus breakdown engine smoke", "tree fallen branch blocked", "protest march crowd police",
          "pothole deep damaged surface", "signal failure junction dark"]


def _topics(spark, texts):
    rows = topics(spark.createDataFrame(list(enumerate(texts)), "incident_id long, desc_normalized string")).collect()
    assert len(rows) == len(texts)
    return {r.incident_id: (r.topic, r.topic_label) for r in rows}


def test_texts_of_one_theme_share_a_labelled_topic(spark):
    texts = [f"{THEMES[i % 6]} spot{i}" for i in range(60)] + [THEMES[0], THEMES[0], ""]
    found = _topics(spark, texts)
    assert found[62] == (-1, None) and found[60] == found[61]
    groups = [{found[i] for i in range(60) if i % 6 == theme} for theme in range(6)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 6
    for theme, ((topic, label),) in enumerate(groups):
        words, terms = set(THEMES[theme].split()), label.split(" | ")
        assert 0 <= topic < 6 and len(terms) == 5
        assert {w for term in terms for w in term.split()} <= words


def test_texts_without_shared_terms(spark):
    assert set(_topics(spark, [f"alone{i}" for i in range(10)]).values()) == {(0, None)}
    assert set(_topics(spark, ["same text"] * 5 + [""]).values()) == {(-1, None)}
