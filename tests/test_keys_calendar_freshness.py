"""Dense keys, the complete calendar and source freshness."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import calendar, freshness


def test_calendar_names_and_weekends(spark):
    days = calendar.build_calendar(spark, "2025-08-15", "2025-08-18").orderBy("calendar_date").collect()
    assert [(d.day_of_week, d.is_weekend) for d in days] == [
        ("Friday", False), ("Saturday", True), ("Sunday", True), ("Monday", False)
    ]
    assert days[0].date_id == 20250815


def test_calendar_gaps_find_each_problem(spark):
    complete = calendar.build_calendar(spark, "2025-01-01", "2025-01-05")
    loaded = (
        complete.where(F.col("calendar_date") != F.lit("2025-01-02").cast("date"))
        .unionByName(complete.where(F.col("calendar_date") == F.lit("2025-01-03").cast("date")))
        .withColumn("is_weekend", F.when(F.col("day") == 4, F.lit(None)).otherwise(F.col("is_weekend")))
        .unionByName(calendar.build_calendar(spark, "2026-01-01", "2026-01-01"))
    )
    got = sorted((r.calendar_date.isoformat(), r.problem) for r in calendar.calendar_gaps(loaded, complete, "2025-01-01", "2025-01-05").collect())
    assert got == [("2025-01-02", "missing"), ("2025-01-03", "repeated"), ("2025-01-04", "mismatch"), ("2026-01-01", "out_of_range")]


def test_freshness_grades(spark):
    def loads(*times):
        return spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")

    got = freshness.source_freshness(
        {
            "fresh": (loads(dt.datetime(2025, 9, 30, 12)), "t"),
            "stale": (loads(dt.datetime(2025, 9, 29, 0)), "t"),
            "old": (loads(dt.datetime(2025, 9, 1)), "t"),
            "empty": (loads(), "t"),
            "future": (loads(dt.datetime(2025, 10, 1, 0, 0, 1, 500000)), "t"),
        },
        "2025-10-01 00:00:00",
        dt.timedelta(hours=24),
        dt.timedelta(hours=72),
    )
    rows = {r.source_table: (r.age_seconds, r.status) for r in got.collect()}
    assert rows == {
        "fresh": (43200, "pass"), "stale": (172800, "warn"), "old": (2592000, "error"),
        "empty": (None, "error"), "future": (-2, "pass"),
    }
