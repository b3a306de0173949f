import datetime as dt

from pyspark.sql import functions as F

from roadpulse.functions.columns import (
    closure_flag, hour_band, md5_bucket, parse_ts, truthy_int, utc_hour, utc_weekday,
)


def test_parse_ts_formats(spark):
    vals = ["2023-01-01 05:34:29+00:00", "2023-01-01T12:18:39.918Z", "2023-08-12 10:46:01+05:30",
            "2023-05-19 16:38:08", " 2023-01-01 05:34:29Z ", "2023-02-30 10:00:00", "", "NaT",
            "15-09-2023 10:00:00", "2023-01-01 24:00:00", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_ts("s")).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2023, 1, 1, 5, 34, 29), dt.datetime(2023, 1, 1, 12, 18, 39, 918000),
            dt.datetime(2023, 8, 12, 5, 16, 1), dt.datetime(2023, 5, 19, 16, 38, 8),
            dt.datetime(2023, 1, 1, 5, 34, 29), None, None, None, None, None, None]
    got_utc = [None if g is None else g.replace(tzinfo=None) if g.tzinfo is None else g.astimezone(utc).replace(tzinfo=None)
               for g in got]
    assert got_utc == want


def test_calendar_parts_in_utc(spark):
    df = spark.createDataFrame([("2024-02-12 18:00:00+00:00",)], "s string").select(parse_ts("s").alias("t"))
    r = df.select(utc_hour("t").alias("h"), utc_weekday("t").alias("d"),
                  hour_band(utc_hour("t")).alias("b")).first()
    assert (r.h, r.d, r.b) == (18, 0, "evening")


def test_flags(spark):
    vals = ["TRUE", " 1 ", "true", "0", "yes", "", None, "FALSE"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(closure_flag("s")).collect()] == [True, True, True, False, False, False, False, False]
    vals = ["yes", "True", "1", "t", "no", "f", None, "Yes "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(truthy_int("s")).collect()] == [1, 1, 1, 1, 0, 0, 0, 0]


def test_md5_bucket_matches_python(spark):
    import hashlib
    ids = [0, 1, 42, 2033938181711200261, -7]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(md5_bucket(F.col("id"))).collect()]
    want = [int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
