"""Web purchases credited to the advertising campaigns that brought the visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.models import sales_contribution

#: Microseconds before a purchase in which a visit from a campaign counts.
CREDIT_SPAN = 7 * 24 * 60 * 60 * 1_000_000


def campaign_in(payload: Column) -> Column:
    """The first query parameter 'campaign' of the payload's referrer, as written; NULL if missing or empty."""
    referrer = F.get_json_object(payload, "$.referrer")
    return F.nullif(F.regexp_extract(referrer, r"^[^?#]*\?(?:[^#]*?&)??campaign=([^&#]*)", 1), F.lit(""))


def credited_purchases(events: DataFrame) -> DataFrame:
    """``order_id`` and ``campaign`` of every purchase: the visitor's latest campaign in the span before it.

    A visitor's events are cut into spans as long as the one that counts, so a very active visitor is
    spread over many tasks.  A purchase then needs the events of its own span, and of the span before
    only the last one with a campaign, which is added to the next span's events.
    """
    visitor = ["user_id", "anonymous_id", "span"]
    steps = events.where("ts IS NOT NULL").select(
        "user_id",
        F.when(F.col("user_id").isNull(), F.col("anonymous_id")).alias("anonymous_id"),
        F.expr(f"unix_micros(ts) div {CREDIT_SPAN}").alias("span"),
        "ts",
        F.when(F.col("campaign").isNotNull(), F.struct("ts", "campaign")).alias("visit"),
        F.coalesce(F.lower("event_type") == "purchase", F.lit(False)).alias("is_purchase"),
        "order_id",
    ).where("is_purchase OR visit IS NOT NULL")
    last = steps.where("visit IS NOT NULL").groupBy(*visitor).agg(F.max("visit").alias("visit"))
    carried = last.select("user_id", "anonymous_id", (F.col("span") + 1).alias("span"), "visit.ts", "visit", F.lit(False).alias("is_purchase"))
    until_now = Window.partitionBy(*visitor).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = steps.unionByName(carried, allowMissingColumns=True).withColumn("visit", F.max("visit").over(until_now)).where("is_purchase")
    in_time = F.unix_micros("ts") - F.unix_micros("visit.ts") <= CREDIT_SPAN
    return found.select("order_id", F.when(in_time, F.col("visit.campaign")).alias("campaign"))


def campaign_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, credited purchases and their sales for each campaign.

    ``events`` are clicks without repeated deliveries, with their ``campaign``; ``orders`` has one
    current row per order.  Purchases without a campaign are counted under NULL.  An order that several
    purchases name adds its sales once to each of their campaigns.
    """
    purchases = credited_purchases(events)
    one = F.lit(1).cast("bigint")
    sales = purchases.where("order_id IS NOT NULL").distinct().join(orders, "order_id")
    figures = (
        events.where("ts IS NOT NULL AND campaign IS NOT NULL").select("campaign", one.alias("visits"))
        .unionByName(purchases.select("campaign", one.alias("purchases")), allowMissingColumns=True)
        .unionByName(sales.select("campaign", sales_contribution().cast("decimal(28,2)").alias("sales")), allowMissingColumns=True)
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return figures.groupBy("campaign").agg(
        total("visits").alias("visits"), total("purchases").alias("purchases"), total("sales").cast("decimal(38,2)").alias("sales")
    )
