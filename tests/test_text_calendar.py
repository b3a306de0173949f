import datetime as dt

from pyspark.sql import functions as F

from roadpulse.functions.text import keyword_flag, normalize_description, normalized_word_count, theme_flag, whitespace_word_count
from roadpulse.operators import calendar


def test_normalize_description(spark):
    # Made-up descriptions with a placeholder, a link and a mail address.
    vals = ["Tree FALL at [LOCATION], see http://x.in/a!!", "mail me@x.in: hit-and-run  café", "   ", None,
            "ರಸ್ತೆ jam"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    out = df.select(normalize_description("d").alias("n")).select("n", normalized_word_count("n").alias("w")).collect()
    assert [(r.n, r.w) for r in out] == [("tree fall at see", 4), ("mail hit-and-run caf", 3), ("", 0), ("", 0),
                                         ("jam", 1)]


def test_keyword_substring_and_theme_word_boundary(spark):
    df = spark.createDataFrame([("white car",), ("hit and run",), ("éjam here",), ("unjam",)], "t string")
    r = df.select(keyword_flag("t", "accident").alias("k"), theme_flag("t", "desc_traffic_slow").alias("s"),
                  whitespace_word_count("t").alias("w")).collect()
    assert [x.k for x in r] == [1, 1, 0, 0]
    # ASCII word boundaries: 'é' is not a word character, so 'jam' after it is a whole word.
    assert [x.s for x in r] == [0, 0, 1, 0]
    assert [x.w for x in r] == [2, 3, 2, 1]


def test_normalised_words_are_cut_in_one_pass(spark):
    # Made-up text with control characters, an underscore, dashes, and an address without a link before it.
    df = spark.createDataFrame([(" a_b \x00\x1f--C.D!\t\x0b\x7f9 x@y www.z[PHONE]ok ",)], "d string").select(normalize_description("d").alias("n"))
    assert df.first().n == "a_b --c d 9 ok"
    assert df._jdf.queryExecution().analyzed().toString().count("[^A-Za-z0-9_\\s-]") == 0


def test_keywords_are_compared_as_bytes(spark):
    plan = spark.createDataFrame([("car",)], "t string").select(keyword_flag("t", "accident"))._jdf.queryExecution().analyzed().toString()
    assert "contains(" in plan.lower() and "instr(" not in plan.lower()


def test_holiday_dimension_and_long_weekend(spark):
    # Made-up calendar rows: a fixed and a variable entry on one date, a repeat, and a Tuesday holiday.
    rows = [(dt.date(2024, 11, 1), "state", "State Day", 1, "fixed"),
            (dt.date(2024, 11, 1), "festival", "Diwali", 3, "variable"),
            (dt.date(2024, 1, 26), "national", "Republic Day", 2, "fixed"),
            (dt.date(2024, 1, 26), "state", "Other", 2, "variable"),
            (dt.date(2024, 1, 26), "national", "Republic Day", 2, "fixed"),
            (dt.date(2024, 10, 1), "festival", "Fest", 3, "variable")]
    cal = spark.createDataFrame(rows, "holiday_date date, holiday_type string, holiday_name string, risk_tier int, source string")
    dim = calendar.holiday_dimension(cal)
    got = {r.holiday_date: (r.holiday_type, r.holiday_name, r.risk_tier) for r in dim.collect()}
    assert got[dt.date(2024, 11, 1)] == ("festival", "Diwali", 3)
    assert got[dt.date(2024, 1, 26)] == ("national", "Republic Day", 2)
    days = spark.createDataFrame([(dt.date(2024, 9, 30),), (dt.date(2024, 6, 5),), (dt.date(2024, 10, 1),)], "d date")
    out = {r.d: (r.holiday_type, r.holiday_name, r.holiday_risk_tier)
           for r in calendar.holiday_lookup(days, "d", dim).collect()}
    assert out[dt.date(2024, 9, 30)] == ("state", "Long weekend (Fest)", 1)
    assert out[dt.date(2024, 6, 5)] == ("none", "", 0)
    assert out[dt.date(2024, 10, 1)] == ("festival", "Fest", 3)
    ov = calendar.apply_override(F.lit("national"), F.lit(None).cast("string"))
    r = calendar.holiday_lookup(days, "d", dim).select(*[v.alias(k) for k, v in ov.items()]).first()
    assert r.holiday_type == "national" and r.holiday_risk_tier == 2


def test_word_patterns_respect_ascii_word_borders(spark):
    from roadpulse.functions.text import ascii_word_regex
    texts = {"a jam.": True, "jam": True, "jams": False, "éjam": True, "_jam": False, "ajam jam2": False, "x jamé": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.hit for r in df.select("t", F.col("t").rlike(ascii_word_regex(r"\b(?:jam|slow)\b")).alias("hit")).collect()} == texts
    assert "|" not in ascii_word_regex(r"\bjam\b")  # no choice of borders to try at every character
