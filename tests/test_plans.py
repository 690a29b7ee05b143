"""Physical plans: no Python in the hot path, broadcast calendar, pruned scans."""

from starmart.operators import constraints, models, quality
from starmart.plans import reports
from starmart.session import configure
from starmart.sources.schemas import STAR_SPECS
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_broadcasts_calendar_and_prunes_columns(spark):
    df = reports.fct_daily_sales(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "raw_orders" in line and "ReadSchema" in line]
    assert scan and "customer_id" not in scan[0] and "order_status" not in scan[0]


def test_checks_stay_on_the_jvm(spark):
    for report in (reports.zscore_outliers, reports.sessionize, reports.dedupe_clicks, reports.stg_customers):
        plan = _plan(report(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_window_over_fact_rows(spark):
    folder = data_dir("sf0.001")
    for report in (reports.fct_daily_sales, reports.zscore_outliers, reports.test_suite, reports.sessionize,
                   reports.dedupe_clicks, reports.duplicate_emails, reports.sales_by_customer,
                   reports.constraint_keys, reports.check_unique):
        plan = _plan(report(spark, folder))
        assert "Window [" not in plan and "WindowGroupLimit" not in plan, report.__name__


def test_hot_product_is_split_where_statistics_are_joined(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    rows = spark.range(200_000).selectExpr("id AS order_id", "IF(id % 10 > 0, 1, id) AS product_id", "CAST(id % 1000 AS DOUBLE) AS total_amount")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        outliers = quality.zscore_outliers(rows.repartition(16))
        outliers.collect()
        assert "skew=true" in _plan(outliers)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_key_checks_of_a_load_begin_in_small_parts(spark):
    configure(spark)
    dates = spark.range(10).selectExpr("id % 7 AS date_id", "DATE '2024-03-01' AS calendar_date")
    plan = _plan(constraints.annotate(dates, STAR_SPECS["dim_date"]))
    assert "hashpartitioning(date_id" in plan and ", 1024)" in plan


def test_sales_report_begins_in_small_parts(spark):
    configure(spark)
    orders = spark.range(10).selectExpr("id AS customer_id", "id AS product_id", "id AS date_id", "1 AS quantity", "2.00BD AS total_amount")
    others = spark.range(10).selectExpr("id AS customer_id", "id AS product_id", "id AS date_id", "2024 AS year", "3 AS month", "'a' AS category", "'b' AS country")
    plan = _plan(models.sales_report(orders, others, others, others))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all(", 1024)" in line for line in exchanges)
