"""The stored star: loads that appear at once, and appends checked against what is stored."""

from types import SimpleNamespace

import pytest

from starmart.plans import jobs
from starmart.sources.manifest import JointTables
from starmart.sources.schemas import STAR_SPECS
from tests import seed

NOW = "2025-09-01 06:00:00"


def _star(spark, customers=(1, 2, 3, 4, 5), orders=seed.ORDERS, days=None):
    dates = seed.calendar(spark)
    return SimpleNamespace(
        dim_customers=seed.customers(spark, customers), dim_products=seed.products(spark, () if days == 0 else (1, 2, 3, 4, 5)),
        dim_date=dates.where("false") if days == 0 else dates, fact_orders=seed.fact(spark, orders),
    )


def _counts(rows):
    return {r.table_name: tuple(r)[1:] for r in rows.collect()}


def _ids(spark, database):
    return {name: sorted(r[0] for r in spark.table(f"{database}.{name}").select(spec.key).collect()) for name, spec in STAR_SPECS.items()}


def test_readers_stay_on_the_old_star_when_a_load_stops(spark, scratch_dir, monkeypatch):
    jobs.load_star_schema(spark, _star(spark), "stopped_star", f"{scratch_dir}/star", NOW)
    before, write, other = _ids(spark, "stopped_star"), JointTables.write, _star(spark, (1, 3), seed.ORDERS[:2])
    for load, stop_at in ((jobs.load_star_schema, "dim_products"), (jobs.load_star_schema, "commit"), (jobs.append_star_schema, "fact_orders")):
        with monkeypatch.context() as patch:
            patch.setattr(JointTables, "write", lambda self, name, *rest, at=stop_at: 1 / 0 if name == at else write(self, name, *rest))
            if stop_at == "commit":
                patch.setattr(JointTables, "commit", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                load(spark, other, "stopped_star", "", NOW)
        assert _ids(spark, "stopped_star") == before
    jobs.load_star_schema(spark, other, "stopped_star", "", NOW)
    after = _ids(spark, "stopped_star")
    assert (after["dim_customers"], after["fact_orders"]) == ([1, 3], [1, 2])


def test_a_reader_ends_with_the_rows_it_began_with(spark, scratch_dir):
    jobs.load_star_schema(spark, _star(spark), "pinned_star", f"{scratch_dir}/star", NOW)
    orders = jobs.stored_star_table(JointTables(spark, f"{scratch_dir}/star"), "fact_orders")
    jobs.load_star_schema(spark, _star(spark, orders=seed.ORDERS[:1]), "pinned_star", "", NOW)
    assert orders.count() == len(seed.ORDERS)
    assert spark.table("pinned_star.fact_orders").count() == 1


def test_appends_reject_stored_keys_and_emails(spark, scratch_dir):
    jobs.load_star_schema(spark, _star(spark), "appended_star", f"{scratch_dir}/star", NOW)
    more = _star(spark, (5, 6, 7, 8, 8), [(7, 1, 1, 1, 1, "1.00", "1.00"), (20, 6, 1, 2, 1, "1.00", "1.00"), (21, 8, 1, 2, 1, "1.00", "1.00")], days=0)
    # Customer 7 comes with the email of customer 1, customer 8 twice.
    more.dim_customers = more.dim_customers.replace("c7@example.test", "c1@example.test", "email")
    first = jobs.append_star_schema(spark, more, "appended_star", "", NOW)
    assert _counts(first) == {"dim_customers": (5, 1, 4), "dim_products": (5, 0, 0), "dim_date": (5, 0, 0), "fact_orders": (7, 1, 2)}
    reasons = {r.customer_id: r.violations for r in spark.table("appended_star.dim_customers_rejected").collect()}
    assert reasons == {5: ["stored_primary_key", "stored_unique_email"], 7: ["stored_unique_email"], 8: ["primary_key", "unique_email"]}
    assert {r.order_id: r.violations for r in spark.table("appended_star.fact_orders_rejected").collect()} == {7: ["stored_primary_key"], 21: ["fk_customer"]}

    stored = _ids(spark, "appended_star")
    assert _counts(jobs.append_star_schema(spark, more, "appended_star", "", NOW))["dim_customers"] == (6, 0, 5)
    assert _ids(spark, "appended_star") == stored
    # Keys of an earlier append count as stored too, and its customers as parents.
    last = _star(spark, (6, 9), [(20, 1, 1, 1, 1, "1.00", "1.00"), (22, 6, 1, 1, 1, "1.00", "1.00")], days=0)
    counts = _counts(jobs.append_star_schema(spark, last, "appended_star", "", NOW))
    assert (counts["dim_customers"], counts["fact_orders"]) == ((6, 1, 1), (8, 1, 1))


def test_append_reads_only_stored_keys_in_range(spark, scratch_dir):
    jobs.load_star_schema(spark, _star(spark), "ranged_star", f"{scratch_dir}/star", NOW)
    from starmart.operators import constraints

    stored = jobs.stored_star_table(JointTables(spark, f"{scratch_dir}/star"), "fact_orders")
    plan = constraints.annotate(seed.fact(spark, [(90, 1, 1, 1, 1, "1.00", "1.00")]), STAR_SPECS["fact_orders"], None, stored)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_id,90)" in text and "LessThanOrEqual(order_id,90)" in text
