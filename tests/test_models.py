"""Daily mart and roll-ups on the small seed star and on edge rows."""

import datetime as dt
from decimal import Decimal

from starmart.operators import models
from tests import seed


def _mart(df):
    rows = [(r.date_id, r.calendar_date, r.total_qty, r.total_sales, r.order_count) for r in df.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))


def test_seed_daily_sales(spark):
    got = _mart(models.daily_sales(seed.fact(spark), seed.calendar(spark)))
    assert got == [
        (1, dt.date(2024, 2, 28), 7, Decimal("65.00"), 2),
        (2, dt.date(2024, 2, 29), 2, Decimal("81.00"), 1),
        (3, dt.date(2024, 3, 1), 2, Decimal("30.00"), 1),
        (4, dt.date(2024, 3, 2), 7, Decimal("47.30"), 2),
        (5, dt.date(2024, 3, 3), 2, Decimal("24.00"), 1),
    ]


def test_missing_totals_unknown_days_and_repeated_calendar_rows(spark):
    rows = [
        (1, 1, 1, 1, 2, "5.00", None),  # total recomputed: 10.00
        (2, 1, 1, 1, None, None, None),  # contributes 0
        (3, 1, 1, 1, 2, "5.00", "1.00"),  # stored total wins
        (4, 1, 1, 99, 1, "1.00", "1.00"),  # unknown day keeps its own group
        (5, 1, 1, None, 1, "1.00", "1.00"),  # NULL day forms its own group
        (6, 1, 1, 2, 1, "2.00", "2.00"),  # day 2 is in the calendar twice
    ]
    dates = seed.calendar(spark)
    dates = dates.unionByName(dates.where("date_id = 2"))
    got = _mart(models.daily_sales(seed.fact(spark, rows), dates))
    assert got[0] == (None, None, 1, Decimal("1.00"), 1)
    assert (1, dt.date(2024, 2, 28), 4, Decimal("11.00"), 3) in got
    assert (2, dt.date(2024, 2, 29), 2, Decimal("4.00"), 2) in got
    assert (99, None, 1, Decimal("1.00"), 1) in got


def test_monthly_and_reconcile_agree_with_daily(spark):
    fact, dates = seed.fact(spark), seed.calendar(spark)
    monthly = models.monthly_sales(fact, dates).collect()
    assert sorted((r.year, r.month, r.total_qty, r.total_sales, r.order_count) for r in monthly) == [
        (2024, 2, 9, Decimal("146.00"), 3),
        (2024, 3, 11, Decimal("101.30"), 4),
    ]
    checks = {r.metric: r.matches for r in models.reconcile_mart(fact, models.daily_sales(fact, dates)).collect()}
    assert checks == {"rows": True, "quantity": True, "sales": True}


def test_sales_by_customer_counts_each_row_once(spark):
    dates = seed.calendar(spark)
    dates = dates.unionByName(dates)
    got = {r.customer_id: r for r in models.sales_by_customer(seed.fact(spark), dates).collect()}
    assert got[1].orders == 2 and got[1].total_qty == 7 and got[1].total_sales == Decimal("65.00")
    assert got[1].first_order_date == dt.date(2024, 2, 28)
    assert got[1].last_order_date == dt.date(2024, 3, 2)
