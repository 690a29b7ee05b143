"""Properties: partitioning does not change results; backfills and reloads are repeatable."""

import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import models, quality, staging
from starmart.plans.mart import DailyMart
from starmart.plans.star import Star
from tests import seed
from tests.conftest import data_dir


def _rows(df):
    """Rows in a fixed order, doubles rounded (summation order may differ across partitionings)."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    raw = Star(spark, data_dir("sf0.001")).raw
    dates = models.dim_date(raw.date_dim)
    one = models.fact_orders(staging.stg_orders(raw.orders.coalesce(1)))
    many = models.fact_orders(staging.stg_orders(raw.orders.repartition(13, "source_file")))
    assert _rows(models.daily_sales(one, dates)) == _rows(models.daily_sales(many, dates))
    assert _rows(quality.zscore_outliers(one)) == _rows(quality.zscore_outliers(many))
    assert _rows(quality.quartiles(one)) == _rows(quality.quartiles(many))


def test_staging_keeps_every_row_and_mart_counts_add_up(spark):
    star = Star(spark, data_dir("sf0.001"))
    n = star.raw.orders.count()
    assert star.stg_orders.count() == n and star.fact_orders.count() == n
    total = star.daily_sales.agg(F.sum("order_count")).first()[0]
    repeated_days = star.dim_date.groupBy("date_id").count().where("count > 1").count()
    if repeated_days == 0:
        assert total == n


def test_backfill_replaces_only_days_in_range_and_is_repeatable(spark, scratch_dir):
    dates = seed.calendar(spark)
    stored = models.daily_sales(seed.fact(spark), dates)
    mart = DailyMart(spark, scratch_dir)
    mart.rebuild(stored)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch_dir}/rows/*/*.parquet")}

    # Day 2 loses its orders, day 3 gains one, day 5 is outside the range.
    current = seed.fact(spark, [r for r in seed.ORDERS if r[3] != 2] + [(9, 1, 1, 3, 1, "1.00", "1.00"), (10, 1, 1, 5, 1, "1.00", "1.00")])
    mart.backfill(current, dates, "2024-02-29", "2024-03-02")
    first = _rows(mart.read())
    written = spark.read.parquet(f"{scratch_dir}/rows").where("version LIKE '000000000001-%'")
    assert sorted(r.date_id for r in written.collect()) == [3, 4]
    mart.backfill(current, dates, "2024-02-29", "2024-03-02")
    assert first == _rows(mart.read())
    by_day = {r[0]: r for r in first}
    assert 2 not in by_day
    assert by_day[3][2:] == (3, Decimal("31.00"), 2)
    for day in (1, 5):
        assert by_day[day] == tuple(next(r for r in stored.collect() if r.date_id == day))
    assert files == {f: os.path.getmtime(f) for f in files}  # stored files stay as they were

    mart.rebuild(models.daily_sales(current.where("date_id = 5"), dates))
    assert [r.date_id for r in mart.read().collect()] == [5]


def test_late_files_rewrite_only_their_days_and_count_once(spark, scratch_dir):
    dates, mart = seed.calendar(spark), DailyMart(spark, scratch_dir)
    unknown = [(8, 1, 1, 77, 1, "1.00", "1.00"), (9, 1, 1, None, None, None, None)]  # no calendar day
    batches = [seed.ORDERS[:5] + unknown, seed.ORDERS[5:6], seed.ORDERS[:1] + seed.ORDERS[6:] + unknown]
    for i, batch in enumerate(batches):
        for _ in range(2):  # the second time as after a stop
            mart.add(seed.fact(spark, batch), dates, i)
        so_far = [row for b in batches[: i + 1] for row in b]
        assert _rows(mart.read()) == _rows(models.daily_sales(seed.fact(spark, so_far), dates))
    written = spark.read.parquet(f"{scratch_dir}/rows").where("version LIKE '000000000001-%'")
    assert [r.date_id for r in written.collect()] == [4]
