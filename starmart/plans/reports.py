"""Reports over the raw exports stored under one folder.

Each function takes a SparkSession and the folder holding the stored tables
(``raw_orders.parquet``, ``raw_customers.parquet``, ...), models what it needs
and returns a DataFrame.  Most are lazy.  Reports that pass over the fact
several times (repairs, findings, the gate) first write a typed copy of the
fact under the session's checkpoint folder, and the last section runs the
writing jobs of ``starmart.plans.jobs`` into a fresh folder there and returns
what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import (
    calendar,
    campaigns,
    clicks,
    constraints,
    customers,
    forecast,
    freshness,
    history,
    identities,
    models,
    quality,
    remediation,
    staging,
    tickets,
)
from starmart.plans import jobs
from starmart.plans.star import Star
from starmart.session import configure, new_run_dir
from starmart.sources.catalog import RawTables, read_source
from starmart.sources.schemas import FACT_ORDERS_SPEC, STAR_SPECS
from starmart.streaming.loaders import ORDER_VERSION, TICKET_VERSION, latest_versions


def _star(spark: SparkSession, location: str) -> Star:
    configure(spark)
    return Star(spark, location)


def _stored_fact(spark: SparkSession, location: str, label: str) -> tuple[Star, DataFrame]:
    """The modelled star and its fact written once, for reports that pass over the fact often."""
    star = _star(spark, location)
    return star, star.stored_fact(new_run_dir(spark, label))


# ---------------------------------------------------------------- staging and models


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    """Staged customers: one row per raw row, typed and standardised."""
    return _star(spark, location).stg_customers


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    """Staged products: title-cased text, parsed price and time."""
    return _star(spark, location).stg_products


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    """Staged order lines: typed keys and measures, default status, parsed time."""
    return _star(spark, location).stg_orders


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Customer dimension."""
    return _star(spark, location).dim_customers


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Product dimension, a missing price read as zero."""
    return _star(spark, location).dim_products


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Calendar dimension, strictly cast from the raw calendar."""
    return _star(spark, location).dim_date


def fact_orders(spark: SparkSession, location: str) -> DataFrame:
    """Order fact."""
    return _star(spark, location).fact_orders


def fct_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Daily sales mart: quantity, sales and order count per order day."""
    return _star(spark, location).daily_sales


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Sales rolled up to calendar months."""
    star = _star(spark, location)
    return models.monthly_sales(star.fact_orders, star.dim_date)


def sales_by_customer(spark: SparkSession, location: str) -> DataFrame:
    """Orders, quantity, sales and first and last order day per customer."""
    star = _star(spark, location)
    return models.sales_by_customer(star.fact_orders, star.dim_date)


def order_history(spark: SparkSession, location: str) -> DataFrame:
    """Every state that an order has had, with the time span in which it was current."""
    configure(spark)
    return history.order_history(RawTables(spark, location).orders)


def reconcile_mart(spark: SparkSession, location: str) -> DataFrame:
    """Whether the daily mart adds up to the fact in rows, quantity and sales."""
    star = _star(spark, location)
    return models.reconcile_mart(star.fact_orders, star.daily_sales)


# ---------------------------------------------------------------- column rules


def lenient_casts(spark: SparkSession, location: str) -> DataFrame:
    """Exported text measures parsed into quantity and money, NULL when unreadable."""
    configure(spark)
    return staging.parse_measures(RawTables(spark, location).orders)


def lenient_timestamps(spark: SparkSession, location: str) -> DataFrame:
    """Exported creation times parsed into zone-less timestamps."""
    configure(spark)
    return staging.parse_created_at(RawTables(spark, location).orders)


def normalize_text(spark: SparkSession, location: str) -> DataFrame:
    """Customer names title-cased and emails lower-cased, both trimmed."""
    configure(spark)
    return staging.normalize_names(RawTables(spark, location).customers)


def scan_source(spark: SparkSession, location: str, source: str = "raw", table: str = "ORDERS") -> DataFrame:
    """A declared source table read by logical name with its declared schema."""
    configure(spark)
    return read_source(spark, source, table, location)


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Staged customers whose email is NULL."""
    return quality.not_null(_star(spark, location).stg_customers, "email")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Staged order ids held by more than one row, with their counts."""
    return quality.unique(_star(spark, location).stg_orders, "order_id")


def check_non_negative(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows with a negative quantity."""
    return quality.non_negative(_star(spark, location).fact_orders, "quantity")


def null_rate(spark: SparkSession, location: str) -> DataFrame:
    """Share of fact rows with a missing total."""
    return quality.null_rate(_star(spark, location).fact_orders, "total_amount")


def null_rate_profile(spark: SparkSession, location: str) -> DataFrame:
    """Null rate of every column of the staged models and the calendar."""
    star = _star(spark, location)
    return quality.null_rate_profile(
        {
            "stg_customers": star.stg_customers,
            "stg_products": star.stg_products,
            "stg_orders": star.stg_orders,
            "dim_date": star.dim_date,
        }
    )


def duplicate_emails(spark: SparkSession, location: str) -> DataFrame:
    """Staged email addresses shared by more than one customer id."""
    return quality.shared_values(_star(spark, location).stg_customers, "email", "customer_id")


def test_suite(spark: SparkSession, location: str) -> DataFrame:
    """The fifteen declared column tests with their failure counts."""
    return quality.column_tests(_star(spark, location).models(), quality.DECLARED_TESTS)


def quartiles(spark: SparkSession, location: str) -> DataFrame:
    """Exact first and third quartiles of order quantity."""
    return quality.quartiles(_star(spark, location).fact_orders, "quantity")


def approx_quartiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quartiles of order quantity within 1% rank error."""
    return quality.approx_quartiles(_star(spark, location).fact_orders, "quantity", 0.01)


def group_stats(spark: SparkSession, location: str) -> DataFrame:
    """Mean and sample deviation of order totals per product."""
    return quality.group_stats(_star(spark, location).fact_orders, "total_amount", "product_id")


def iqr_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose quantity lies outside the exact interquartile fences."""
    return quality.iqr_outliers(_star(spark, location).fact_orders, "quantity")


def iqr_outliers_approx(spark: SparkSession, location: str) -> DataFrame:
    """Orders outside interquartile fences built on approximate quartiles."""
    fact = _star(spark, location).fact_orders
    return quality.iqr_outliers(
        fact, "quantity", stats=quality.approx_quartiles(fact, "quantity", 0.01)
    )


def order_total_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose total lies outside the interquartile fences of all totals.

    Totals are continuous: nearly every order may have its own, so the exact quartiles are found by
    selection.
    """
    fact = _star(spark, location).fact_orders
    quartiles = quality.exact_percentiles(fact, "total_amount", [0.25, 0.75])
    return quality.iqr_outliers(fact, "total_amount", stats=spark.createDataFrame([tuple(quartiles)], "q1 double, q3 double"))


def zscore_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose total is at least three deviations from their product's mean."""
    return quality.zscore_outliers(_star(spark, location).fact_orders)


def fk_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose customer or product is missing from the dimensions."""
    star = _star(spark, location)
    return quality.fk_breaks(star.fact_orders, star.dim_customers, star.dim_products)


def findings(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """The IQR, z-score and key-break findings of the modelled fact as one issue table."""
    fact = star.fact_orders if fact is None else fact
    return quality.dq_issues(
        quality.iqr_outliers(fact, "quantity"),
        quality.zscore_outliers(fact),
        quality.fk_breaks(fact, star.dim_customers, star.dim_products),
    )


def dq_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """The fixed remediation advice for every finding, written next to the findings and read back."""
    out = new_run_dir(spark, "dq_suggestions")
    star = _star(spark, location)
    return jobs.write_findings(findings(star, star.stored_fact(out)), out)[1]


def dq_gate(spark: SparkSession, location: str, fail: bool | None = None) -> DataFrame:
    """Findings per check with pass, warn or fail; ``fail`` defaults to DQ_FAIL_ON_ISSUE.

    The gate task reports its findings and suggestions, stores this summary and ends with an error if
    any status is 'fail'; the summary is read after the task has ended either way.
    """
    return advanced_dq_check(spark, location, fail)


# ---------------------------------------------------------------- declared constraints


def _star_tables(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "dim_date": star.dim_date,
        "fact_orders": star.fact_orders,
    }


def constraint_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Missing required values of the four star tables."""
    tables = _star_tables(_star(spark, location))
    return quality.union_all(
        [constraints.not_null_violations(tables[n], STAR_SPECS[n]) for n in tables]
    )


def constraint_keys(spark: SparkSession, location: str) -> DataFrame:
    """Repeated primary keys of the star tables and repeated customer emails."""
    tables = _star_tables(_star(spark, location))
    return quality.union_all([constraints.key_violations(tables[n], STAR_SPECS[n]) for n in tables])


def constraint_checks(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows failing the positive-quantity, price and total checks."""

    return constraints.check_violations(_star(spark, location).fact_orders, FACT_ORDERS_SPEC)


def constraint_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Fact foreign keys matching no customer, product or calendar row."""
    tables = _star_tables(_star(spark, location))
    return constraints.foreign_key_violations(tables["fact_orders"], FACT_ORDERS_SPEC, tables)


# ---------------------------------------------------------------- repairs


def recompute_total(spark: SparkSession, location: str) -> DataFrame:
    """Totals of z-score-flagged orders recomputed as quantity x unit price."""
    _, fact = _stored_fact(spark, location, "recompute")
    return remediation.recompute_total(fact, quality.zscore_outliers(fact))


def impute_median(spark: SparkSession, location: str) -> DataFrame:
    """Totals of z-score-flagged orders replaced by their product's median."""
    _, fact = _stored_fact(spark, location, "impute")
    return remediation.impute_median(fact, quality.zscore_outliers(fact))


def clamp_iqr(spark: SparkSession, location: str) -> DataFrame:
    """Quantities clamped into the interquartile fences."""
    return remediation.clamp_iqr(_star(spark, location).fact_orders, "quantity")


def remediate_orders(spark: SparkSession, location: str) -> DataFrame:
    """The fact with key breaks held out, flagged totals repaired and quantities clamped."""
    star, fact = _stored_fact(spark, location, "remediate")
    return remediation.remediate(fact, star.dim_customers, star.dim_products)


def daily_sales_after_remediation(spark: SparkSession, location: str) -> DataFrame:
    """The daily mart over the remediated fact."""
    star, fact = _stored_fact(spark, location, "remediate")
    repaired = remediation.remediate(fact, star.dim_customers, star.dim_products)
    return models.daily_sales(repaired, star.dim_date)


# ---------------------------------------------------------------- calendar and freshness

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2025-12-31"


def calendar_gaps(
    spark: SparkSession, location: str, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Missing, repeated, mismatched and out-of-range days of the loaded calendar."""
    configure(spark)
    loaded = models.dim_date(RawTables(spark, location).date_dim)
    complete = calendar.build_calendar(spark, start, end)
    return calendar.calendar_gaps(loaded, complete, start, end)


def source_freshness(
    spark: SparkSession,
    location: str,
    as_of: str = "2025-10-01 00:00:00",
    warn_after: dt.timedelta = dt.timedelta(hours=24),
    error_after: dt.timedelta = dt.timedelta(hours=72),
) -> DataFrame:
    """Pass, warn or error per loaded source from the age of its newest row."""
    configure(spark)
    raw = RawTables(spark, location)
    return freshness.source_freshness(
        {
            "raw_orders": (raw.orders, "ingested_at"),
            "click_messages": (raw.click_messages, "received_at"),
            "support_tickets": (raw.support_tickets, "synced_at"),
        },
        as_of,
        warn_after,
        error_after,
    )


# ---------------------------------------------------------------- clicks


def parsed_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Typed clicks from every valid message; duplicate deliveries kept."""
    configure(spark)
    return clicks.parse_clicks(RawTables(spark, location).click_messages)


def dedupe_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Clicks with repeated deliveries of one event removed."""
    return clicks.dedupe_clicks(parsed_clicks(spark, location))


def sessionize(spark: SparkSession, location: str) -> DataFrame:
    """Visitor sessions separated by more than thirty minutes without clicks."""
    return clicks.sessionize(clicks.dedupe_clicks(parsed_clicks(spark, location)))


def click_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Sessions per day that went from viewing a product to cart, checkout and purchase."""
    return clicks.click_funnel(clicks.dedupe_clicks(parsed_clicks(spark, location)))


def campaign_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Visits, purchases and sales that each advertising campaign brought."""
    configure(spark)
    messages = RawTables(spark, location).click_messages
    events = clicks.dedupe_clicks(clicks.parse_clicks(messages, {"campaign": campaigns.campaign_in(F.col("payload"))}))
    return campaigns.campaign_attribution(events, current_orders(spark, location))


# ---------------------------------------------------------------- customers and tickets


def current_orders(spark: SparkSession, location: str) -> DataFrame:
    """The newest version of every order, staged."""
    configure(spark)
    return staging.stg_orders(latest_versions(RawTables(spark, location).orders, "order_id", ORDER_VERSION))


def current_tickets(spark: SparkSession, location: str) -> DataFrame:
    """The newest version of every help-desk ticket."""
    configure(spark)
    return latest_versions(RawTables(spark, location).support_tickets, "ticket_id", TICKET_VERSION)


def ticket_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Open tickets by the day they were opened, status and priority."""
    return tickets.ticket_backlog(current_tickets(spark, location))


def ticket_service_times(spark: SparkSession, location: str) -> DataFrame:
    """How long customers wait for an answer and a solution, and how often tickets are reopened."""
    current = current_tickets(spark, location)
    return tickets.ticket_service_times(RawTables(spark, location).support_tickets, current)


def unify_identities(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids and web visitors with the person they belong to."""
    return identities.unify_identities(_star(spark, location).dim_customers, parsed_clicks(spark, location))


def predict_orders(spark: SparkSession, location: str, start: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Orders expected from each customer in the three months from ``start`` on."""
    return forecast.predict_orders(current_orders(spark, location), _star(spark, location).dim_date, start)


def customer_360(spark: SparkSession, location: str) -> DataFrame:
    """Current orders, web sessions and support tickets in one row per customer."""
    star = _star(spark, location)
    return customers.customer_360(
        star.dim_customers, current_orders(spark, location), star.dim_date, sessionize(spark, location), current_tickets(spark, location)
    )


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    """Customers of each first-order month who order again in later months."""
    star = _star(spark, location)
    return customers.customer_retention(star.fact_orders, star.dim_date)


# ---------------------------------------------------------------- jobs that write
#
# These run a writing job into a fresh folder under the session's shared
# checkpoint root and return what the job stored.


def dq_issues(spark: SparkSession, location: str) -> DataFrame:
    """Findings written as JSON lines grouped by check, read back."""
    out = new_run_dir(spark, "dq_issues")
    star = _star(spark, location)
    stored, _, _, _ = jobs.write_findings(findings(star, star.stored_fact(out)), out)
    return stored


def build_and_test_models(spark: SparkSession, location: str) -> DataFrame:
    """Models published as views, the mart stored, then the column-test results."""
    return jobs.build_and_test_models(spark, location, new_run_dir(spark, "models"))


def materialize_view(spark: SparkSession, location: str) -> DataFrame:
    """The staged orders published as a view and read by name."""
    return jobs.materialize_view(spark, location)


def materialize_table(spark: SparkSession, location: str) -> DataFrame:
    """The daily mart rebuilt, stored as a table and read back."""
    return jobs.materialize_table(spark, location, new_run_dir(spark, "mart"))


def quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows split into clean and held tables, read back with their reasons."""
    return jobs.quarantine_orders(_star(spark, location), new_run_dir(spark, "quarantine"))


def load_star_schema(spark: SparkSession, location: str, database: str = "star") -> DataFrame:
    """Modelled tables loaded into the constrained star tables; loaded and rejected counts."""
    star = _star(spark, location)
    return jobs.load_star_schema(
        spark, star, database, new_run_dir(spark, "star"), dt.datetime.now().replace(microsecond=0)
    )


def star_sales_report(spark: SparkSession, location: str, database: str = "star") -> DataFrame:
    """Sales of the accepted orders, after loading the star schema, with subtotals."""
    load_star_schema(spark, location, database)
    names = ("fact_orders", "dim_customers", "dim_products", "dim_date")
    return models.sales_report(*[spark.table(f"{database}.{name}") for name in names])


def daily_run(spark: SparkSession, location: str, fail: bool | None = False) -> DataFrame:
    """The daily job with failing off (warn): rows written per table."""
    return jobs.daily_run(spark, location, new_run_dir(spark, "daily_run"), fail)


def advanced_dq_check(spark: SparkSession, location: str, fail: bool | None = None) -> DataFrame:
    """The scheduled quality task's gate summary.

    The task raises after reporting when failing is on and there are
    findings; this report then returns the summary the task stored.
    """
    out = new_run_dir(spark, "dq_check")
    try:
        return jobs.advanced_dq_check(spark, location, out, fail)
    except quality.DataQualityError:
        return spark.read.parquet(f"{out}/dq_gate")
