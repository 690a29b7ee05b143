"""Freshness of loaded sources from the age of their newest loaded row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_freshness(
    sources: dict[str, tuple[DataFrame, str]],
    as_of: str | dt.datetime,
    warn_after: dt.timedelta,
    error_after: dt.timedelta,
) -> DataFrame:
    """One row per source: newest load time, its age in whole seconds and a status.

    ``sources`` maps a table name to (DataFrame, load-time column).  Status is
    'error' when nothing is loaded or the age exceeds ``error_after``, 'warn'
    when it exceeds ``warn_after``, otherwise 'pass'.  Each source costs one
    global max over one column.
    """
    as_of_text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    parts = []
    for name, (df, column) in sources.items():
        newest = df.agg(F.max(F.col(column).cast("timestamp_ntz")).alias("newest"))
        micros = F.expr(f"timestampdiff(MICROSECOND, newest, timestamp_ntz'{as_of_text}')")
        age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
        parts.append(
            newest.select(
                F.lit(name).alias("source_table"),
                "newest",
                age.alias("age_seconds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(F.col("age_seconds") > int(error_after.total_seconds()), F.lit("error"))
        .when(F.col("age_seconds") > int(warn_after.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("source_table", "newest", "age_seconds", status.alias("status"))
