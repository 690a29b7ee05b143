"""Declared sources and published views."""

import pytest

from starmart.plans import jobs
from starmart.sources import schemas
from starmart.sources.catalog import UnknownSourceError, read_source
from tests.conftest import data_dir


def test_sources_resolve_case_insensitively_and_reject_unknown_names(spark):
    folder = data_dir("sf0.001")
    orders = read_source(spark, "RAW", "orders", folder)
    assert orders.schema == schemas.RAW_ORDERS
    for source, table in (("raw", "ORDER"), ("warehouse", "ORDERS")):
        with pytest.raises(UnknownSourceError):
            read_source(spark, source, table, folder)


def test_view_reflects_rows_appended_after_publishing(spark, scratch_dir):
    raw = f"{scratch_dir}/exports"
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    stored.limit(10).write.parquet(f"{raw}/raw_orders.parquet")
    view = jobs.materialize_view(spark, raw, staging_db="views_staging")
    assert view.count() == 10
    stored.limit(5).write.mode("append").parquet(f"{raw}/raw_orders.parquet")
    assert spark.table("views_staging.stg_orders").count() == 15
