"""Customer overview, retention, ticket backlog, click funnel and sales report on made-up rows."""

import datetime as dt
from decimal import Decimal

from starmart.operators import  models
from starmart.plans import reports
from starmart.sources import schemas
from tests import seed
from tests.conftest import data_dir

NOON = dt.datetime(2024, 3, 1, 12)


def _tickets(spark, rows):
    """Current tickets from (ticket, customer, status, priority, created, deleted)."""
    filled = [
        {"ticket_id": i, "customer_id": c, "status": s, "priority": p, "created_at": at, "updated_at": at, "synced_at": at, "channel": "web", "is_deleted": gone}
        for i, c, s, p, at, gone in rows
    ]
    names = schemas.SUPPORT_TICKETS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schemas.SUPPORT_TICKETS)


TICKETS = [
    (1, 1, "open", "high", NOON, False),
    (2, 1, "new", None, NOON, False),
    (3, 9, "solved", "high", NOON, False),
    (4, 1, "open", "high", NOON, True),
    (5, None, "open", "high", NOON + dt.timedelta(hours=13), False),
    (6, 2, "open", "high", NOON, False),
]


def _clicks(spark, rows):
    """Clicks from (visitor, minutes after the start, event type)."""
    start = dt.datetime(2024, 3, 1, 23)
    return spark.createDataFrame(
        [(u, None, start + dt.timedelta(minutes=m), kind) for u, m, kind in rows],
        "user_id long, anonymous_id string, ts timestamp, event_type string",
    )


def test_sales_add_up_at_every_level(spark):
    shops = seed.products(spark).selectExpr("product_id", "IF(product_id < 3, 'Toys', NULL) AS category")
    people = seed.customers(spark).selectExpr("customer_id", "IF(customer_id = 1, 'Peru', 'Chad') AS country")
    found = models.sales_report(seed.fact(spark), people, shops, seed.calendar(spark)).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in found}
    assert len(got) == len(found)
    assert got["total", None, None, None, None] == (7, 5, 20, Decimal("247.30"))
    assert got["month", 2024, 2, None, None] == (3, 3, 9, Decimal("146.00"))
    assert got["category", 2024, 2, "Toys", None] == (2, 2, 6, Decimal("110.00"))
    assert got["category", 2024, 2, None, None] == (1, 1, 3, Decimal("36.00"))
    assert got["country", 2024, 3, None, "Chad"] == (3, 3, 7, Decimal("72.30"))
    for level in ("country", "category", "month"):
        assert sum(r.orders for r in found if r.level == level) == 7
        assert sum(r.total_sales for r in found if r.level == level) == Decimal("247.30")


def test_stored_tables_agree_with_their_sources(spark):
    folder = data_dir("sf0.001")
    overview = reports.customer_360(spark, folder).agg({"sessions": "sum", "open_tickets": "sum"}).first()
    sessions = reports.sessionize(spark, folder)
    assert overview["sum(sessions)"] == sessions.where("user_id IS NOT NULL").count()
    assert overview["sum(open_tickets)"] <= reports.ticket_backlog(spark, folder).agg({"tickets": "sum"}).first()[0]
    assert reports.click_funnel(spark, folder).agg({"sessions": "sum"}).first()[0] == sessions.count()
    loaded = {r.table_name: r.loaded for r in reports.load_star_schema(spark, folder).collect()}
    assert reports.star_sales_report(spark, folder).where("level = 'total'").first().orders == loaded["fact_orders"]
