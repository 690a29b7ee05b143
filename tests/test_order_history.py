"""States of orders over several export files."""

import datetime as dt

from starmart.operators import history, staging
from starmart.sources.catalog import RawTables
from starmart.sources.schemas import RAW_ORDERS
from starmart.streaming.loaders import ORDER_VERSION, latest_versions
from tests.conftest import data_dir


def test_states_follow_each_other_without_gaps(spark):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    row = lambda order, status, hour, file, quantity="1": (order, 1, 1, 1, quantity, "1.00", None, status, None, file, at(hour))
    rows = [
        row(1, "NEW", 1, "a"), row(1, "NEW", 1, "a"), row(1, "NEW", 2, "b", " 1 "),  # copies, and the same once staged
        row(1, "SHIPPED", 3, "c"), row(1, "LOST", 3, "bb"),  # landed together: the greater name counts
        row(1, "NEW", 5, "d"),  # back to an earlier state
        row(2, None, 4, "c"), row(2, "COMPLETED", 6, "e"),  # a missing status reads as completed
    ]
    found = history.order_history(spark.createDataFrame(rows, RAW_ORDERS).repartition(5)).collect()
    spans = sorted((r.order_id, r.order_status, r.valid_from, r.valid_to) for r in found if r.valid_to) + sorted((r.order_id, r.order_status, r.valid_from) for r in found if not r.valid_to)
    assert spans == [(1, "NEW", at(1), at(3)), (1, "SHIPPED", at(3), at(5)), (1, "NEW", at(5)), (2, "COMPLETED", at(4))]


def test_latest_states_are_the_current_orders(spark):
    raw = RawTables(spark, data_dir("odd")).orders
    latest = history.order_history(raw).where("valid_to IS NULL").drop("valid_from", "valid_to")
    current = staging.stg_orders(latest_versions(raw, "order_id", ORDER_VERSION))
    assert latest.exceptAll(current).isEmpty() and current.exceptAll(latest).isEmpty()
