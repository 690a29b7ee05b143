"""The complete calendar and its comparison with a loaded calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["year", "month", "day", "day_of_week", "is_weekend"]


def build_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by yyyymmdd.

    Days are generated from ``spark.range`` so the rows are spread over tasks.
    Weekday names are English ('Monday'); Saturday and Sunday are weekend days.
    """
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    n_days = (last - first).days + 1
    day = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(n_days)
        .select(day.alias("calendar_date"))
        .select(
            F.date_format("calendar_date", "yyyyMMdd").cast("bigint").alias("date_id"),
            "calendar_date",
            F.year("calendar_date").alias("year"),
            F.month("calendar_date").alias("month"),
            F.dayofmonth("calendar_date").alias("day"),
            F.date_format("calendar_date", "EEEE").alias("day_of_week"),
            F.dayofweek("calendar_date").isin(1, 7).alias("is_weekend"),
        )
    )


def calendar_gaps(loaded: DataFrame, complete: DataFrame, start: str, end: str) -> DataFrame:
    """Problems of a loaded calendar against the complete one, matched on calendar_date.

    One row per (calendar_date, problem): 'missing', 'repeated', 'mismatch'
    (any calendar attribute differs, NULL counting as different) or
    'out_of_range'.  date_id is ignored.
    """
    in_range = F.col("calendar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    missing = complete.select("calendar_date").join(
        loaded.select("calendar_date"), "calendar_date", "left_anti"
    ).select("calendar_date", F.lit("missing").alias("problem"))
    repeated = (
        loaded.groupBy("calendar_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("calendar_date", F.lit("repeated").alias("problem"))
    )
    expected = complete.select(
        "calendar_date", *[F.col(c).alias(f"_expected_{c}") for c in CALENDAR_COLUMNS]
    )
    differs = F.lit(False)
    for c in CALENDAR_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_expected_{c}"))
    mismatch = (
        loaded.join(expected, "calendar_date", "inner")
        .where(differs)
        .select("calendar_date", F.lit("mismatch").alias("problem"))
    )
    out_of_range = loaded.where(F.col("calendar_date").isNotNull() & ~in_range).select(
        "calendar_date", F.lit("out_of_range").alias("problem")
    )
    return missing.unionByName(repeated).unionByName(mismatch).unionByName(out_of_range).distinct()
