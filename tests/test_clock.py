"""Local days across daylight-saving changes, and creation-time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promokit.functions import clock



def test_day_bounds_in_chicago(spark):
    instants = [dt.datetime(2026, 3, 8, 5, 59, 59), dt.datetime(2026, 3, 8, 6, 0),
                dt.datetime(2026, 3, 9, 4, 59, 59), dt.datetime(2026, 3, 9, 5, 0)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    day = clock.local_day(F.col("t"), "America/Chicago")
    rows = df.select(day.alias("d"), clock.day_start(day, "America/Chicago").alias("s"),
                     clock.day_end(day, "America/Chicago").alias("e")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 3, 7), dt.date(2026, 3, 8), dt.date(2026, 3, 8), dt.date(2026, 3, 9)]
    length = rows[1].e - rows[1].s
    assert length == dt.timedelta(hours=23)
    assert rows[0].e == rows[1].s


def test_created_at_forms(spark):
    texts = ["2026-03-01T10:00:00+10:00", "2026-03-01T10:00:00.123456789Z", "2026-03-01T10:00:00-05:30",
             "2026-03-01T10:00:00", "03/01/2026 10:00", "2026-13-01T10:00:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clock.created_instant(F.col("t")).alias("i"),
                     clock.created_offset_minutes(F.col("t")).alias("m")).collect()
    assert rows[0].i == dt.datetime(2026, 3, 1, 0, 0) and rows[0].m == 600
    assert rows[1].i == dt.datetime(2026, 3, 1, 10, 0, 0, 123456) and rows[1].m == 0
    assert rows[2].i == dt.datetime(2026, 3, 1, 15, 30) and rows[2].m == -330
    assert all(r.i is None for r in rows[3:])
    assert rows[5].m is None
