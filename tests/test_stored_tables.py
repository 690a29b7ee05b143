"""Reports over the stored tables compared with the reference SQL in DuckDB."""

import pytest

from starmart.plans import reference_sql as sql
from starmart.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir

REPORTS = {
    "scan_source": (reports.scan_source, "SELECT * FROM raw_orders"),
    "lenient_casts": (reports.lenient_casts, sql.PARSED_MEASURES_SQL),
    "lenient_timestamps": (reports.lenient_timestamps, sql.PARSED_CREATED_AT_SQL),
    "normalize_text": (reports.normalize_text, sql.NORMALIZED_NAMES_SQL),
    "stg_customers": (reports.stg_customers, sql.STAGED_CUSTOMERS_SQL),
    "stg_products": (reports.stg_products, sql.STAGED_PRODUCTS_SQL),
    "stg_orders": (reports.stg_orders, sql.STAGED_ORDERS_SQL),
    "dim_products": (reports.dim_products, sql.PRODUCT_DIMENSION_SQL),
    "dim_date": (reports.dim_date, sql.CALENDAR_DIMENSION_SQL),
    "sales_by_customer": (reports.sales_by_customer, sql.SALES_BY_CUSTOMER_SQL),
    "check_not_null": (reports.check_not_null, sql.STAGED_EMAIL_NOT_NULL_SQL),
    "check_unique": (reports.check_unique, sql.REPEATED_ORDER_IDS_SQL),
    "check_non_negative": (reports.check_non_negative, sql.NEGATIVE_QUANTITY_SQL),
    "null_rate": (reports.null_rate, sql.MISSING_TOTAL_RATE_SQL),
    "null_rate_profile": (reports.null_rate_profile, sql.NULL_RATE_PROFILE_SQL),
    "duplicate_emails": (reports.duplicate_emails, sql.SHARED_EMAILS_SQL),
    "test_suite": (reports.test_suite, sql.COLUMN_TEST_RESULTS_SQL),
    "quartiles": (reports.quartiles, sql.QUANTITY_QUARTILES_SQL),
    "order_total_outliers": (reports.order_total_outliers, sql.ORDER_TOTAL_OUTLIERS_SQL),
    "group_stats": (reports.group_stats, sql.PRODUCT_TOTAL_STATS_SQL),
    "fk_breaks": (reports.fk_breaks, sql.KEY_BREAKS_SQL),
    "constraint_not_null": (reports.constraint_not_null, sql.REQUIRED_VALUE_VIOLATIONS_SQL),
    "constraint_keys": (reports.constraint_keys, sql.REPEATED_KEY_VIOLATIONS_SQL),
    "constraint_checks": (reports.constraint_checks, sql.ROW_CHECK_VIOLATIONS_SQL),
    "constraint_foreign_keys": (reports.constraint_foreign_keys, sql.FOREIGN_KEY_VIOLATIONS_SQL),
    "calendar_gaps": (reports.calendar_gaps, sql.CALENDAR_PROBLEMS_SQL),
    "source_freshness": (reports.source_freshness, sql.SOURCE_FRESHNESS_SQL),
    "dedupe_clicks": (reports.dedupe_clicks, sql.DEDUPED_CLICKS_SQL),
    "sessionize": (reports.sessionize, sql.VISITOR_SESSIONS_SQL),
    "build_and_test_models": (reports.build_and_test_models, sql.BUILD_TEST_RESULTS_SQL),
    "materialize_view": (reports.materialize_view, sql.STAGED_ORDERS_VIEW_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name):
    report, reference = REPORTS[name]
    folder = data_dir("sf0.01")
    assert_same_rows(report(spark, folder), reference, folder)


@pytest.mark.parametrize("name", ["stg_customers", "sessionize", "constraint_keys"])
def test_report_matches_on_odd_rows(spark, name):
    report, reference = REPORTS[name]
    folder = data_dir("odd")
    assert_same_rows(report(spark, folder), reference, folder)


def test_dirty_tables_trigger_every_check(spark):
    folder = data_dir("sf0.01")
    for report in (reports.iqr_outliers, reports.zscore_outliers, reports.fk_breaks, reports.constraint_checks):
        assert report(spark, folder).limit(1).count() == 1


def test_daily_run_publishes_only_through_the_gate(spark):
    from starmart.operators.quality import DataQualityError

    folder = data_dir("sf0.001")
    written = {r.table_name: r.rows for r in reports.daily_run(spark, folder, fail=False).collect()}
    assert written["dq_gate"] == 3 and written["test_results"] == 15
    location = spark.sql("DESCRIBE FORMATTED reporting.fct_daily_sales").where("col_name = 'Location'").first()[1]
    with pytest.raises(DataQualityError):
        reports.daily_run(spark, folder, fail=True)
    after = spark.sql("DESCRIBE FORMATTED reporting.fct_daily_sales").where("col_name = 'Location'").first()[1]
    assert after == location
    assert spark.table("reporting.fct_daily_sales").count() == written["fct_daily_sales"]


def test_scheduled_quality_task_reports_then_fails(spark, scratch_dir):
    import os

    from starmart.operators.quality import DataQualityError
    from starmart.plans import jobs

    folder = data_dir("sf0.001")
    out = f"{scratch_dir}/dq"
    with pytest.raises(DataQualityError):
        jobs.advanced_dq_check(spark, folder, out, fail=True)
    assert sorted(d for d in os.listdir(f"{out}/dq_issues") if d.startswith("check=")) == [
        "check=fk_breaks", "check=iqr_quantity", "check=zscore_amount",
    ]
    issues = spark.read.json(f"{out}/dq_issues").count()
    assert issues > 0 and spark.read.json(f"{out}/dq_suggestions").count() == issues
    summary = {r.check: r.status for r in spark.read.parquet(f"{out}/dq_gate").collect()}
    assert set(summary.values()) <= {"fail", "pass"} and "fail" in summary.values()
    warned = jobs.advanced_dq_check(spark, folder, f"{scratch_dir}/dq-warn", fail=False)
    assert {r.status for r in warned.collect()} <= {"warn", "pass"}
