"""How many orders each customer will place next."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored

#: Earlier periods that the forecast learns from: with three months each, one of every season.
LEARNED_PERIODS = 4


def _months_later(day: dt.date, months: int) -> dt.date:
    """The first day of a month some months later or earlier."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def _share_of_orders(monthly: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Each customer's part of the orders to expect in the ``months`` from ``start`` on, and their actual number.

    The part is the customer's share of all orders before ``start``.  Everything together is expected to
    repeat the last ``months``.
    """
    month, first = F.col("month"), F.lit(start)
    orders_in = lambda when: F.coalesce(F.sum(F.when(when, F.col("orders"))), F.lit(0))
    totals = monthly.agg(
        orders_in(month < first).alias("earlier"),
        orders_in((month < first) & (month >= F.lit(_months_later(start, -months)))).alias("latest"),
    ).first()
    customers = monthly.groupBy("customer_id").agg(
        orders_in(month < first).alias("earlier"),
        orders_in((month >= first) & (month < F.lit(_months_later(start, months)))).cast("double").alias("orders_after"),
    )
    part = F.col("earlier") * F.lit(totals.latest / max(totals.earlier, 1))
    return customers.where("earlier > 0").select("customer_id", part.alias("part"), F.sqrt(part).alias("root"), "orders_after")


def predict_orders(orders: DataFrame, dates: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """``expected_orders`` in the ``months`` from ``start`` (first day of a month) on, for each earlier customer.

    ``orders`` has one current row per order.  Customers differ much more from each other than a customer
    does over time, so the share of all earlier orders tells more than the latest months alone.  A linear
    regression on that share and its root corrects it for growth and for customers with few orders.  It
    learns from the periods of ``months`` before ``start``; orders from ``start`` on take no part.  Its fit adds up
    sums over all customers, so memory doesn't grow with them.  Without customers old enough to learn
    from, the share is returned as it is.
    """
    days = dates.where("calendar_date IS NOT NULL").groupBy("date_id").agg(F.min("calendar_date").alias("order_date"))
    known = orders.where("customer_id IS NOT NULL").select("customer_id", "date_id").join(days, "date_id").where(F.col("order_date") < F.lit(start))
    monthly = stored(known.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders")), "monthly-orders")
    now = _share_of_orders(monthly, start, months)
    inputs = VectorAssembler(inputCols=["part", "root"], outputCol="features")
    periods = [_share_of_orders(monthly, _months_later(start, -months * i), months) for i in range(1, LEARNED_PERIODS + 1)]
    examples = inputs.transform(reduce(DataFrame.union, periods))
    if examples.isEmpty():
        return now.select("customer_id", F.col("part").alias("expected_orders"))
    fitted = LinearRegression(labelCol="orders_after", predictionCol="expected", solver="normal").fit(examples)
    return fitted.transform(inputs.transform(now)).select("customer_id", F.greatest("expected", F.lit(0.0)).alias("expected_orders"))
