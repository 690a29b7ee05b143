"""Jobs that build, check and publish the star schema and its marts.

Each job takes the folder of the raw exports and a folder it may write into
(``out``).  Nothing outside ``out`` and the named catalog databases is
written.  Gates run before publishing: a failed gate leaves the published
tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from starmart.operators import constraints, models, quality, remediation, staging
from starmart.plans.quarantine import Quarantine
from starmart.plans.star import Star
from starmart.session import configure
from starmart.sources import sinks
from starmart.sources.catalog import table_path
from starmart.sources.manifest import JointTables
from starmart.sources.schemas import STAR_SPECS

log = logging.getLogger(__name__)

ISSUES_SCHEMA = "`check` STRING, order_id BIGINT, detail STRING"
SUGGESTIONS_SCHEMA = "order_id BIGINT, `check` STRING, suggestion STRING"


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> int:
    """Write ``df`` to the new folder ``path`` and return the rows written, counted while writing.

    The folder must not exist yet: jobs write into fresh folders and never
    replace what is already stored.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


# ---------------------------------------------------------------- models as catalog views


def register_raw(spark: SparkSession, location: str, database: str = "raw") -> None:
    """Register the raw exports under ``location`` as external catalog tables."""
    sinks.create_database(spark, database)
    for name in ("raw_customers", "raw_products", "raw_orders", "raw_date_dim"):
        sinks.replace_external(spark, f"{database}.{name}", table_path(location, name))


def publish_models(
    spark: SparkSession,
    raw_db: str = "raw",
    staging_db: str = "staging",
    analytics_db: str = "analytics",
) -> dict[str, str]:
    """Publish the seven models as persistent views in their layer namespaces.

    The views store no rows: each read re-reads the raw tables.  Returns the
    qualified view names by model.
    """
    sinks.create_database(spark, staging_db)
    sinks.create_database(spark, analytics_db)
    names = {
        "stg_customers": f"{staging_db}.stg_customers",
        "stg_products": f"{staging_db}.stg_products",
        "stg_orders": f"{staging_db}.stg_orders",
        "dim_customers": f"{analytics_db}.dim_customers",
        "dim_products": f"{analytics_db}.dim_products",
        "dim_date": f"{analytics_db}.dim_date",
        "fact_orders": f"{analytics_db}.fact_orders",
    }
    definitions = {
        "stg_customers": (staging.STG_CUSTOMERS_COLUMNS, f"{raw_db}.raw_customers"),
        "stg_products": (staging.STG_PRODUCTS_COLUMNS, f"{raw_db}.raw_products"),
        "stg_orders": (staging.STG_ORDERS_COLUMNS, f"{raw_db}.raw_orders"),
        "dim_customers": (models.DIM_CUSTOMERS_COLUMNS, names["stg_customers"]),
        "dim_products": (models.DIM_PRODUCTS_COLUMNS, names["stg_products"]),
        "dim_date": (models.DIM_DATE_COLUMNS, f"{raw_db}.raw_date_dim"),
        "fact_orders": (models.FACT_ORDERS_COLUMNS, names["stg_orders"]),
    }
    for model, (columns, source) in definitions.items():
        sinks.publish_view(spark, names[model], staging.select_sql(columns, source))
    return names


def build_and_test_models(
    spark: SparkSession,
    location: str,
    out: str,
    raw_db: str = "raw",
    staging_db: str = "staging",
    analytics_db: str = "analytics",
) -> DataFrame:
    """Publish the models as views, rebuild and store the daily mart, then run the column tests.

    The mart is written to a fresh folder under ``out`` and published as
    ``<analytics_db>.fct_daily_sales``, replacing the previous version in
    full.  A failing test does not undo the build.  Returns the test results.
    """
    configure(spark)
    register_raw(spark, location, raw_db)
    names = publish_models(spark, raw_db, staging_db, analytics_db)
    mart = models.daily_sales(spark.table(names["fact_orders"]), spark.table(names["dim_date"]))
    mart_path = f"{out}/fct_daily_sales/{uuid.uuid4().hex[:12]}"
    _write_counted(mart, mart_path)
    sinks.publish_location(spark, f"{analytics_db}.fct_daily_sales", mart_path)
    views = {model: spark.table(name) for model, name in names.items()}
    return quality.column_tests(views, quality.DECLARED_TESTS)


def materialize_view(spark: SparkSession, location: str, staging_db: str = "staging") -> DataFrame:
    """Publish the staged orders as view ``<staging_db>.stg_orders`` and read it by name."""
    configure(spark)
    sinks.create_database(spark, staging_db)
    # A view over the files themselves lists them at every read, so new rows show without a refresh.
    files = f"parquet.`{table_path(location, 'raw_orders')}`"
    sinks.publish_view(spark, f"{staging_db}.stg_orders", staging.select_sql(staging.STG_ORDERS_COLUMNS, files))
    return spark.table(f"{staging_db}.stg_orders")


def materialize_table(spark: SparkSession, location: str, out: str, analytics_db: str = "analytics") -> DataFrame:
    """Rebuild the daily mart in full, store it under ``out`` and read the stored table back."""
    configure(spark)
    star = Star(spark, location)
    path = f"{out}/fct_daily_sales/{uuid.uuid4().hex[:12]}"
    _write_counted(star.daily_sales, path)
    sinks.create_database(spark, analytics_db)
    sinks.publish_location(spark, f"{analytics_db}.fct_daily_sales", path)
    return spark.table(f"{analytics_db}.fct_daily_sales")


# ---------------------------------------------------------------- loading the constrained star


def _star_tables(spark: SparkSession, database: str, location: str) -> JointTables:
    """The star tables of ``database``, which is created at ``location`` if it is missing."""
    sinks.create_database(spark, database, location)
    return JointTables(spark, spark.catalog.getDatabase(database).locationUri)


def stored_star_table(tables: JointTables, name: str) -> DataFrame | None:
    """The checked rows of a star table, with ``violations`` and whether they were ``accepted``."""
    results = [StructField("violations", ArrayType(StringType())), StructField("accepted", BooleanType())]
    return tables.read(name, StructType([*STAR_SPECS[name].schema.fields, *results]))


def _check_and_store(tables: JointTables, star: Star, now: dt.datetime | str, keep: bool) -> dict[str, DataFrame]:
    """Write the rows of all four tables, each with the constraints it breaks, and make them visible at once.

    With ``keep`` they are added to the stored rows and checked against these too.
    """
    written: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}
    for name, spec in STAR_SPECS.items():
        stored = stored_star_table(tables, name) if keep else None
        stored = stored.where("accepted") if stored else None
        shaped = sinks.apply_defaults(getattr(star, name), spec, now)
        checked = constraints.annotate(shaped, spec, parents if spec.foreign_keys else None, stored)
        written[name] = tables.write(name, checked.withColumn("accepted", F.size("violations") == 0), "accepted")
        accepted = written[name].where("accepted").select(spec.key)
        parents[name] = accepted.union(stored.select(spec.key)) if stored else accepted
    tables.commit(list(written), keep)
    return written


def _publish_star(spark: SparkSession, database: str, tables: JointTables) -> None:
    """Name the stored rows in the catalog: ``<table>`` and ``<table>_rejected``, with what these rows break.

    The views find the newest state by themselves, so they are made once and never switched.
    """
    for name, spec in STAR_SPECS.items():
        for view, columns, condition in ((name, spec.columns, "accepted"), (f"{name}_rejected", [*spec.columns, "violations"], "NOT accepted")):
            spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{view} AS {tables.select_sql(name, columns, condition)}")


def load_star_schema(
    spark: SparkSession,
    star: Star,
    database: str,
    location: str,
    now: dt.datetime | str,
) -> DataFrame:
    """Load the modelled dimensions and fact into the constrained star tables.

    Creates the namespace if it is missing and checks every declared constraint
    of all four tables.  Accepted rows replace the stored tables, all four at
    once; a load that fails or stops anywhere leaves readers on the previous
    star.  Rejected rows are in ``<table>_rejected``, with the constraints they
    break.  The fact's foreign keys are checked against the accepted dimension
    rows.  Returns (table_name, loaded, rejected).
    """
    configure(spark)
    tables = _star_tables(spark, database, location)
    written = _check_and_store(tables, star, now, keep=False)
    _publish_star(spark, database, tables)
    return quality.union_all([
        rows.agg(F.lit(name).alias("table_name"), F.count_if(F.col("accepted")).alias("loaded"), F.count_if(~F.col("accepted")).alias("rejected"))
        for name, rows in written.items()
    ])


def append_star_schema(spark: SparkSession, star: Star, database: str, location: str, now: dt.datetime | str) -> DataFrame:
    """Append another load to the star tables that ``load_star_schema`` stored.

    The rows are checked as in a first load, and rejected too if their key, or a
    customer's email, is already stored.  Foreign keys may match stored rows or
    those accepted now.  Stored rows stay as they are, and readers see all four
    tables with the new rows or none.  The same load a second time appends
    nothing.  Returns (table_name, stored, appended, rejected), with the number
    of rows stored before.
    """
    configure(spark)
    tables = _star_tables(spark, database, location)
    before = {name: stored_star_table(tables, name) for name in STAR_SPECS}
    written = _check_and_store(tables, star, now, keep=True)
    _publish_star(spark, database, tables)
    return quality.union_all([
        rows.agg(
            F.lit(name).alias("table_name"),
            (before[name].agg(F.count_if(F.col("accepted"))).scalar() if before[name] else F.lit(0)).cast("bigint").alias("stored"),
            F.count_if(F.col("accepted")).alias("appended"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        for name, rows in written.items()
    ])


# ---------------------------------------------------------------- findings, gate and the daily run


def write_findings(issues: DataFrame, out: str) -> tuple[DataFrame, DataFrame, int, int]:
    """Write issues as JSON lines grouped by check, and the suggestions next to them.

    Returns the issues and suggestions read back, and their row counts.
    """
    n_issues = _write_counted(issues, f"{out}/dq_issues", "json", ["check"])
    # The reader puts the partition column last; callers get the declared order.
    stored = issues.sparkSession.read.schema(ISSUES_SCHEMA).json(f"{out}/dq_issues").select("check", "order_id", "detail")
    suggestions = quality.dq_suggestions(stored)
    n_suggestions = _write_counted(suggestions, f"{out}/dq_suggestions", "json", ["check"])
    stored_suggestions = issues.sparkSession.read.schema(SUGGESTIONS_SCHEMA).json(f"{out}/dq_suggestions")
    return stored, stored_suggestions.select("order_id", "check", "suggestion"), n_issues, n_suggestions


def advanced_dq_check(spark: SparkSession, location: str, out: str, fail: bool | None = None) -> DataFrame:
    """The scheduled quality task over the modelled fact.

    Runs the IQR, z-score and key-break checks, writes findings and
    suggestions as JSON, writes and reports the gate summary, and raises
    ``DataQualityError`` when failing is on and any finding exists.  Returns the
    stored gate summary.
    """
    configure(spark)
    star = Star(spark, location)
    fact = star.stored_fact(out)
    issues = quality.dq_issues(
        quality.iqr_outliers(fact, "quantity"),
        quality.zscore_outliers(fact),
        quality.fk_breaks(fact, star.dim_customers, star.dim_products),
    )
    stored, _, _, _ = write_findings(issues, out)
    _write_counted(quality.dq_gate(stored, fail), f"{out}/dq_gate")
    summary = spark.read.parquet(f"{out}/dq_gate")
    quality.enforce_gate(summary)
    return summary


def daily_run(
    spark: SparkSession,
    location: str,
    out: str,
    fail: bool | None = None,
    database: str = "reporting",
) -> DataFrame:
    """The daily job: stage, model, check, gate, then publish.

    1. The modelled fact is written once to this run's folder; every check
       and the mart read that typed copy instead of re-parsing the exports.
    2. The mart, findings (JSON), suggestions (JSON), column tests and the
       gate summary are written to the run folder.
    3. If the gate fails (findings or failing tests with failing on), the
       run raises ``DataQualityError`` after writing those tables; the
       published fact and mart stay as they were.
    4. Otherwise the fact and mart are published as
       ``<database>.fact_orders`` and ``<database>.fct_daily_sales`` by
       pointing the catalog tables at the new folders.

    Returns (table_name, rows) for the tables written.
    """
    configure(spark)
    star = Star(spark, location)
    run = f"{out}/runs/{uuid.uuid4().hex[:12]}"
    rows: dict[str, int] = {}

    rows["fact_orders"] = _write_counted(star.fact_orders, f"{run}/fact_orders")
    fact = spark.read.parquet(f"{run}/fact_orders")
    rows["fct_daily_sales"] = _write_counted(models.daily_sales(fact, star.dim_date), f"{run}/fct_daily_sales")

    issues = quality.dq_issues(
        quality.iqr_outliers(fact, "quantity"),
        quality.zscore_outliers(fact),
        quality.fk_breaks(fact, star.dim_customers, star.dim_products),
    )
    stored_issues, _, rows["dq_issues"], rows["dq_suggestions"] = write_findings(issues, run)

    tested = dict(star.models(), stg_orders=fact, fact_orders=fact)
    rows["test_results"] = _write_counted(
        quality.column_tests(tested, quality.DECLARED_TESTS), f"{run}/test_results"
    )
    failing_tests = spark.read.parquet(f"{run}/test_results").where(F.col("failures") > 0).count()
    rows["dq_gate"] = _write_counted(quality.dq_gate(stored_issues, fail), f"{run}/dq_gate")

    summary = spark.read.parquet(f"{run}/dq_gate")
    report = spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")
    try:
        quality.enforce_gate(summary)
        if failing_tests and quality.should_fail(fail):
            raise quality.DataQualityError(f"{failing_tests} column tests failed", [])
    except quality.DataQualityError:
        log.warning("gate failed; published fact and mart left unchanged (run folder %s)", run)
        raise
    if failing_tests:
        log.warning("%s column tests failed; publishing with a warning", failing_tests)

    sinks.create_database(spark, database)
    sinks.publish_location(spark, f"{database}.fact_orders", f"{run}/fact_orders")
    sinks.publish_location(spark, f"{database}.fct_daily_sales", f"{run}/fct_daily_sales")
    return report


# ---------------------------------------------------------------- quarantine


def quarantine_orders(star: Star, out: str) -> DataFrame:
    """Split the fact into the clean and held tables under ``out/quarantine``.

    Returns the rows of both, read back, with ``held`` and ``reasons``.
    """
    fact = star.stored_fact(out)
    tables = Quarantine(star.spark, f"{out}/quarantine")
    tables.hold(
        remediation.quarantine(
            fact,
            quality.fk_breaks(fact, star.dim_customers, star.dim_products),
            quality.iqr_outliers(fact, "quantity"),
        )
    )
    columns = [*models.FACT_COLUMNS, "held", "reasons"]
    clean = tables.clean.withColumns({"held": F.lit(False), "reasons": remediation.empty_reasons()})
    return clean.select(*columns).unionByName(tables.held.withColumn("held", F.lit(True)).select(*columns))
