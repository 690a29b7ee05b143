"""Dimensions, the order fact and the sales marts built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.staging import Columns, select_exprs

DIM_CUSTOMERS_COLUMNS: Columns = [
    (c, c)
    for c in (
        "customer_id", "first_name", "last_name", "email", "city", "state", "country",
        "created_at",
    )
]
DIM_PRODUCTS_COLUMNS: Columns = [
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("category", "category"),
    ("brand", "brand"),
    ("unit_price", "cast(coalesce(unit_price, 0) AS DECIMAL(10,2))"),
    ("created_at", "created_at"),
]
DIM_DATE_COLUMNS: Columns = [
    ("date_id", "cast(date_id AS BIGINT)"),
    ("calendar_date", "cast(calendar_date AS DATE)"),
    ("year", "cast(year AS INT)"),
    ("month", "cast(month AS INT)"),
    ("day", "cast(day AS INT)"),
    ("day_of_week", "cast(day_of_week AS STRING)"),
    ("is_weekend", "cast(is_weekend AS BOOLEAN)"),
]
FACT_ORDERS_COLUMNS: Columns = [
    (c, c)
    for c in (
        "order_id", "customer_id", "product_id", "date_id", "quantity", "unit_price",
        "total_amount", "order_status", "created_at",
    )
]
FACT_COLUMNS = [name for name, _ in FACT_ORDERS_COLUMNS]


def dim_customers(stg: DataFrame) -> DataFrame:
    """Current-state customers: the staged rows projected unchanged."""
    return stg.selectExpr(*select_exprs(DIM_CUSTOMERS_COLUMNS))


def dim_products(stg: DataFrame) -> DataFrame:
    """Products with a missing price read as 0.00."""
    return stg.selectExpr(*select_exprs(DIM_PRODUCTS_COLUMNS))


def dim_date(raw: DataFrame) -> DataFrame:
    """The raw calendar with its seven columns strictly cast; nothing derived or removed."""
    return raw.selectExpr(*select_exprs(DIM_DATE_COLUMNS))


def fact_orders(stg: DataFrame) -> DataFrame:
    """One row per staged order line; nothing imputed so every row stays auditable."""
    return stg.selectExpr(*select_exprs(FACT_ORDERS_COLUMNS))


def sales_contribution() -> Column:
    """A row's sales: its stored total, else quantity x price with NULL factors as 0."""
    return F.coalesce(
        F.col("total_amount"),
        F.coalesce(F.col("quantity"), F.lit(0)) * F.coalesce(F.col("unit_price"), F.lit(0)),
    )


def _sales_measures() -> list[Column]:
    return [
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("total_qty"),
        F.sum(sales_contribution()).cast("decimal(38,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
    ]


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Quantity, sales and order count per (date_id, calendar_date).

    Every fact row is matched to all calendar rows with its date_id; a row with
    no match keeps its date_id with a NULL calendar_date.  The calendar is small
    and bounded by the number of days, so the planner broadcasts it under its
    size threshold and the aggregation is partial before the shuffle: only one
    row per (task, day) crosses the network.
    """
    calendar = dates.select("date_id", "calendar_date")
    return (
        fact.select("date_id", "quantity", "unit_price", "total_amount")
        .join(calendar, "date_id", "left")
        .groupBy("date_id", "calendar_date")
        .agg(*_sales_measures())
    )


def monthly_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """The daily mart rolled up to (year, month) of the matched calendar rows.

    Fact rows are first reduced to one row per date_id, so the calendar join
    and the roll-up run over days rather than order lines.  A day loaded twice
    in the calendar still counts twice, as in the daily mart.
    """
    per_day = (
        fact.groupBy("date_id")
        .agg(
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("qty"),
            F.sum(sales_contribution()).alias("sales"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    calendar = dates.select("date_id", "year", "month")
    return (
        per_day.join(calendar, "date_id", "left")
        .groupBy("year", "month")
        .agg(
            F.sum("qty").cast("bigint").alias("total_qty"),
            F.sum("sales").cast("decimal(38,2)").alias("total_sales"),
            F.sum("n").cast("bigint").alias("order_count"),
        )
    )


def sales_by_customer(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, quantity, sales and first and last order day per customer.

    The calendar is first reduced to one row per date_id, so a day loaded twice
    never counts a fact row twice.
    """
    day_range = dates.groupBy("date_id").agg(
        F.min("calendar_date").alias("first_day"), F.max("calendar_date").alias("last_day")
    )
    return (
        fact.join(day_range, "date_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("total_qty"),
            F.sum(sales_contribution()).cast("decimal(38,2)").alias("total_sales"),
            F.min("first_day").alias("first_order_date"),
            F.max("last_day").alias("last_order_date"),
        )
    )


def reconcile_mart(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows, quantity and sales of the fact against the sums of the daily mart.

    Both sides are one-row aggregates; the mart's sums enter as one scalar
    subquery, so no join is needed.
    """
    fact_totals = fact.agg(
        F.count(F.lit(1)).cast("decimal(38,2)").alias("rows"),
        F.coalesce(F.sum(F.coalesce(F.col("quantity"), F.lit(0))), F.lit(0))
        .cast("decimal(38,2)").alias("quantity"),
        F.coalesce(F.sum(sales_contribution()), F.lit(0)).cast("decimal(38,2)").alias("sales"),
    )
    mart_sums = {
        "rows": "order_count",
        "quantity": "total_qty",
        "sales": "total_sales",
    }
    mart_totals = mart.agg(
        *[
            F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(metric)
            for metric, column in mart_sums.items()
        ]
    )
    mart_row = mart_totals.select(F.struct(*mart_totals.columns)).scalar()
    metrics = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(metric).alias("metric"),
                    F.col(metric).alias("fact_value"),
                    mart_row[metric].alias("mart_value"),
                )
                for metric in mart_sums
            ]
        )
    )
    return fact_totals.select(metrics.alias("r")).select(
        "r.metric",
        "r.fact_value",
        "r.mart_value",
        (F.col("r.fact_value") == F.col("r.mart_value")).alias("matches"),
    )


def sales_report(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales by month, product category and customer country, with subtotals at each level.

    Every order must have exactly one customer, product and day, as in the
    loaded star.  Orders are first reduced to one row per customer and group,
    so the four levels are worked out from far fewer rows.
    """
    groups = ["year", "month", "category", "country"]
    rows = (
        fact.select("customer_id", "product_id", "date_id", "quantity", "total_amount")
        .join(dates.select("date_id", "year", "month"), "date_id")
        .join(products.select("product_id", "category"), "product_id")
        .join(customers.select("customer_id", "country"), "customer_id")
        .groupBy(*groups, "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("qty"), F.sum("total_amount").alias("sales"))
    )
    # A set bit of the grouping id is a column that the level does not group by.
    levels = {0b0000: "country", 0b0001: "category", 0b0011: "month", 0b1111: "total"}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    return (
        rows.groupingSets([[F.col(c) for c in groups[:k]] for k in (4, 3, 2, 0)], *groups)
        .agg(
            level.alias("level"),
            F.sum("n").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("qty").cast("bigint").alias("total_qty"),
            F.sum("sales").cast("decimal(38,2)").alias("total_sales"),
        )
        .select("level", *groups, "orders", "customers", "total_qty", "total_sales")
    )
