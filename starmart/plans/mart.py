"""The stored daily sales mart, of which every change replaces only the days it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import models
from starmart.session import stored
from starmart.sources.schemas import DAILY_SALES
from starmart.streaming.versioned import PartedTable

#: Part of the rows whose date_id no calendar row explains.
NO_DAY = -(1 << 40)


class DailyMart:
    """The mart stored under ``root``: one row per (date_id, calendar_date), one part per day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.days = PartedTable(spark, root, DAILY_SALES, F.coalesce(F.unix_date("calendar_date"), F.lit(NO_DAY)), folders=False)

    def read(self) -> DataFrame:
        return self.days.read()

    def rebuild(self, mart: DataFrame) -> None:
        """Store ``mart`` in place of all days."""
        rows, batch = stored(mart, "daily-mart"), self.days.next_batch()
        touched = rows.union(self.read()).select(self.days.bucket.alias("bucket")).distinct()
        self.days.commit(touched, batch, self.days.write(rows, batch))

    def backfill(self, fact: DataFrame, dates: DataFrame, start: str, end: str) -> None:
        """Rebuild the days from ``start`` to ``end`` from ``fact``; a day without orders loses its row.

        Only fact rows of these days are aggregated, and neither rows nor files of other days are
        read or written.  A second run gives the same table.
        """
        in_range = F.col("calendar_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        days, batch = dates.where(in_range), self.days.next_batch()
        rebuilt = models.daily_sales(fact.join(days.select("date_id").distinct(), "date_id", "left_semi"), days)
        first, last = ((dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days for day in (start, end))
        touched = self.spark.range(first, last + 1).withColumnRenamed("id", "bucket")
        self.days.commit(touched, batch, self.days.write(rebuilt, batch))

    def add(self, fact: DataFrame, dates: DataFrame, batch_id: int) -> None:
        """Add the orders of micro-batch ``batch_id`` to their days; the same batch again adds nothing."""
        if self.days.has(batch_id):
            return
        new = stored(models.daily_sales(fact, dates), "new-sales")
        touched = new.select(self.days.bucket.alias("bucket")).distinct()
        sums = [F.sum(c).cast(DAILY_SALES[c].dataType).alias(c) for c in ("total_qty", "total_sales", "order_count")]
        merged = self.days.read(touched).unionByName(new).groupBy("date_id", "calendar_date").agg(*sums)
        self.days.commit(touched, batch_id, self.days.write(merged, batch_id))
