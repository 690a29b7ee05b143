"""Declared constraints, loading rules and repairs on hand-built rows."""

import datetime as dt
from decimal import Decimal

from starmart.operators import constraints, quality, remediation
from starmart.sources.schemas import FACT_ORDERS_SPEC
from tests import seed


def test_total_must_equal_quantity_times_price_exactly(spark):
    rows = [(1, 1, 1, 1, 4, "7.25", "29.00"), (2, 1, 1, 1, 4, "7.25", "29.01"),
            (3, 1, 1, 1, 0, "-1.00", None)]
    got = sorted((r.order_id, r.constraint_name) for r in constraints.check_violations(seed.fact(spark, rows), FACT_ORDERS_SPEC).collect())
    assert got == [(2, "total_matches"), (3, "price_non_negative"), (3, "quantity_positive")]


def test_annotate_rejects_duplicates_nulls_and_orphans(spark):
    rows = [(1, 1, 1, 1, 1, "1.00", "1.00"), (1, 1, 1, 1, 1, "1.00", "1.00"),
            (2, None, 1, 1, 1, "1.00", "1.00"), (3, 9, 1, 1, 1, "1.00", "1.00"),
            (4, 2, 2, 2, 1, "1.00", "1.00")]
    parents = {
        "dim_customers": seed.customers(spark),
        "dim_products": seed.products(spark),
        "dim_date": seed.calendar(spark),
    }
    got = {r.order_id: r.violations for r in constraints.annotate(seed.fact(spark, rows), FACT_ORDERS_SPEC, parents).collect()}
    assert got[1] == ["primary_key"]
    assert got[2] == ["not_null:customer_id"]
    assert got[3] == ["fk_customer"]
    assert got[4] == []


def seed_null(spark):
    from pyspark.sql import functions as F

    return F.lit(None).cast("string")


def _flagged(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "order_id bigint")


def test_recompute_and_impute_keep_row_count(spark):
    rows = [(i, 1, 1, 1, 1, "10.00", "10.00") for i in range(1, 5)] + [(5, 1, 1, 1, 2, "10.00", "999.00"),
                                                                   (6, 1, 2, 1, None, "10.00", "5.00")]
    fact = seed.fact(spark, rows)
    fixed = {r.order_id: r.total_amount for r in remediation.recompute_total(fact, _flagged(spark, [5, 6])).collect()}
    assert fixed[5] == Decimal("20.00") and fixed[6] is None and fixed[1] == Decimal("10.00")
    imputed = {r.order_id: r.total_amount for r in remediation.impute_median(fact, _flagged(spark, [5, 6])).collect()}
    assert imputed[5] == Decimal("10.00") and imputed[6] == Decimal("5.00")
    assert len(imputed) == 6


def test_median_of_two_middle_values_rounds_half_away_from_zero(spark):
    rows = [(1, 1, 1, 1, 1, "1.00", "10.01"), (2, 1, 1, 1, 1, "1.00", "10.02"), (3, 1, 1, 1, 1, "1.00", "0.00")]
    medians = remediation.product_medians(seed.fact(spark, rows), _flagged(spark, [3]))
    assert medians.first()._median == Decimal("10.02")


def test_clamp_keeps_nulls_and_rounds_inward(spark):
    rows = [(i, 1, 1, 1, q, "1.00", "1.00") for i, q in enumerate([1, 2, 3, 10, None, -5], start=1)]
    got = {r.order_id: r.quantity for r in remediation.clamp_iqr(seed.fact(spark, rows)).collect()}
    fractional = [(i, 1, 1, 1, q, "1.00", "1.00") for i, q in enumerate([1, 2, 2, 3, 40, -40], start=1)]
    # quartiles 1.25 and 2.75: fences -1.0 and 5.0
    clamped = {r.order_id: r.quantity for r in remediation.clamp_iqr(seed.fact(spark, fractional)).collect()}
    assert clamped[5] == 5 and clamped[6] == -1
    # sorted -5, 1, 2, 3, 10: quartiles 1 and 3, fences -2 and 6
    assert got == {1: 1, 2: 2, 3: 3, 4: 6, 5: None, 6: -2}


def test_quarantine_conserves_rows_and_release_resolves_keys(spark):
    rows = [(1, 9, 1, 1, 1, "1.00", "1.00"), (2, 1, 1, 1, 1, "1.00", "1.00"), (3, None, 9, 1, 1, "1.00", "1.00")]
    fact = seed.fact(spark, rows)
    customers, products = seed.customers(spark), seed.products(spark)
    split = remediation.quarantine(fact, quality.fk_breaks(fact, customers, products), quality.iqr_outliers(fact))
    got = {r.order_id: (r.held, r.reasons) for r in split.collect()}
    assert got == {1: (True, ["missing_customer"]), 2: (False, []), 3: (True, ["missing_customer", "missing_product"])}
    held = split.where("held").drop("held", "reasons")
    released = {r.order_id: (r.released, r.reasons_left) for r in remediation.release(held, seed.customers(spark, (1, 9)), products).collect()}
    assert released == {1: (True, []), 3: (False, ["missing_customer", "missing_product"])}


def test_load_star_schema_rejects_and_counts(spark, scratch_dir):
    from types import SimpleNamespace

    from starmart.plans import jobs

    customers = seed.customers(spark).unionByName(seed.customers(spark, (5,)))  # customer 5 twice
    star = SimpleNamespace(
        dim_customers=customers,
        dim_products=seed.products(spark),
        dim_date=seed.calendar(spark),
        fact_orders=seed.fact(spark, seed.ORDERS + [(9, 1, 1, 1, 0, "1.00", "0.00")]),
    )
    counts = jobs.load_star_schema(spark, star, "load_test", f"{scratch_dir}/star", "2025-09-01 06:00:00")
    got = {r.table_name: (r.loaded, r.rejected) for r in counts.collect()}
    # Both rows of customer 5 are rejected, so order 5 (customer 5) loses its parent; order 9 has quantity 0.
    assert got == {"dim_customers": (4, 2), "dim_products": (5, 0), "dim_date": (5, 0), "fact_orders": (6, 2)}
    assert spark.table("load_test.fact_orders").count() == 6
    reasons = {r.order_id: r.violations for r in spark.table("load_test.fact_orders_rejected").collect()}
    assert reasons == {5: ["fk_customer"], 9: ["quantity_positive"]}


def test_failing_load_keeps_the_stored_star(spark, scratch_dir):
    from types import SimpleNamespace

    import pytest
    from pyspark.sql import functions as F

    from starmart.plans import jobs

    star = SimpleNamespace(
        dim_customers=seed.customers(spark), dim_products=seed.products(spark),
        dim_date=seed.calendar(spark), fact_orders=seed.fact(spark),
    )
    jobs.load_star_schema(spark, star, "kept_star", f"{scratch_dir}/star", "2025-09-01 06:00:00")
    star.fact_orders = star.fact_orders.withColumn("quantity", F.raise_error(F.lit("unreadable")).cast("bigint"))
    star.dim_customers = seed.customers(spark, (1,))
    with pytest.raises(Exception, match="unreadable"):
        jobs.load_star_schema(spark, star, "kept_star", f"{scratch_dir}/star", "2025-09-02 06:00:00").collect()
    assert spark.table("kept_star.dim_customers").count() == 5
    assert spark.table("kept_star.fact_orders").count() == 7


def test_released_rows_reach_the_clean_table_once(spark, scratch_dir):
    from starmart.plans.quarantine import Quarantine

    rows = [(1, 9, 1, 1, 1, "1.00", "1.00"), (2, 1, 1, 1, 1, "1.00", "1.00"), (3, None, 9, 1, 1, "1.00", "1.00")]
    fact, customers, products = seed.fact(spark, rows), seed.customers(spark), seed.products(spark)
    tables = Quarantine(spark, f"{scratch_dir}/quarantine")
    tables.hold(remediation.quarantine(fact, quality.fk_breaks(fact, customers, products), quality.iqr_outliers(fact)))
    assert [r.order_id for r in tables.clean.collect()] == [2]
    for _ in range(2):  # the second run finds nothing to release
        tables.release(seed.customers(spark, (1, 9)), products)
        assert sorted(r.order_id for r in tables.clean.collect()) == [1, 2]
        assert [(r.order_id, r.reasons) for r in tables.held.collect()] == [(3, ["missing_customer", "missing_product"])]
