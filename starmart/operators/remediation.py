"""Repairs suggested by the quality checks.

Every repair returns a new DataFrame and leaves the stored fact untouched.
Flags are matched by order id through joins against the distinct flagged ids,
so the fact is never gathered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.models import FACT_COLUMNS
from starmart.session import checkpoint_root


def empty_reasons() -> Column:
    return F.array().cast("array<string>")


def _flag(ids: DataFrame, name: str) -> DataFrame:
    return ids.select("order_id").distinct().withColumn(name, F.lit(True))


def recomputed_total() -> Column:
    """quantity x unit_price as decimal(12,2); NULL when a factor is NULL or it does not fit."""
    return (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")


def recompute_total(fact: DataFrame, flagged: DataFrame) -> DataFrame:
    """Flagged rows get total_amount = quantity x unit_price; all else unchanged."""
    out = fact.join(_flag(flagged, "_flagged"), "order_id", "left")
    total = F.when(F.col("_flagged"), recomputed_total()).otherwise(F.col("total_amount"))
    return out.select(*[total.alias(c) if c == "total_amount" else F.col(c) for c in FACT_COLUMNS])


def product_medians(
    fact: DataFrame, flagged: DataFrame, column: str = "total_amount", by: str = "product_id"
) -> DataFrame:
    """Median of ``column`` per ``by`` over rows whose order id is not flagged.

    Computed in whole cents: rows are counted per (group, cents) first, then an
    exact percentile runs with those counts as frequencies, so a hot group costs
    memory in distinct amounts, not rows.  The mean of two middle values is
    rounded half away from zero to whole cents.
    """
    cents = (F.col(column) * 100).cast("bigint")
    counted = (
        fact.join(_flag(flagged, "_flagged"), "order_id", "left_anti")
        .where(F.col(column).isNotNull() & F.col(by).isNotNull())
        .groupBy(by, cents.alias("_cents"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    median_cents = F.percentile(F.col("_cents").cast("double"), 0.5, F.col("_w"))
    return counted.groupBy(by).agg(
        (F.round(median_cents, 0).cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("_median")
    )


def impute_median(
    fact: DataFrame, flagged: DataFrame, column: str = "total_amount", by: str = "product_id"
) -> DataFrame:
    """Flagged rows get their group's median over unflagged rows, or keep their value."""
    medians = product_medians(fact, flagged, column, by)
    out = fact.join(_flag(flagged, "_flagged"), "order_id", "left").join(medians, by, "left")
    value = F.when(F.col("_flagged") & F.col("_median").isNotNull(), F.col("_median")).otherwise(
        F.col(column)
    )
    return out.select(*[value.alias(c) if c == column else F.col(c) for c in FACT_COLUMNS])


def clamp_iqr(
    fact: DataFrame, column: str = "quantity", k: float = 1.5, stats: DataFrame | None = None
) -> DataFrame:
    """Clamp ``column`` into the interquartile fences, rounded inward to whole numbers.

    A value below the lower fence becomes the smallest whole number not below
    it; one above the upper fence the largest whole number not above it.
    Values inside the fences and NULL stay.
    """
    stats = quality.quartiles(fact, column) if stats is None else stats
    quartile = quality.one_row(stats)
    lo, hi = quality.iqr_fences(quartile["q1"], quartile["q3"], k)
    value = F.col(column)
    clamped = (
        F.when(value < lo, F.ceil(lo))
        .when(value > hi, F.floor(hi))
        .otherwise(value)
        .cast("bigint")
    )
    return fact.select(*[clamped.alias(c) if c == column else F.col(c) for c in fact.columns])


def issue_reasons(fk: DataFrame, iqr: DataFrame) -> DataFrame:
    """Per order id, the ascending distinct reasons to hold it."""
    labels = fk.select("order_id", F.col("issue").alias("_label")).unionByName(
        iqr.select("order_id", F.lit("manual_review").alias("_label"))
    )
    return labels.groupBy("order_id").agg(F.sort_array(F.collect_set("_label")).alias("reasons"))


def quarantine(fact: DataFrame, fk: DataFrame, iqr: DataFrame) -> DataFrame:
    """Every fact row with ``held`` and ``reasons``; clean rows have an empty list.

    Reasons per order id hold at most three labels, so collecting them is
    bounded whatever the number of rows per id.
    """
    out = fact.join(issue_reasons(fk, iqr), "order_id", "left")
    reasons = F.coalesce(F.col("reasons"), empty_reasons())
    return out.select(
        *[F.col(c) for c in FACT_COLUMNS],
        (F.size(reasons) > 0).alias("held"),
        reasons.alias("reasons"),
    )


def key_reasons() -> Column:
    """Over rows from ``attach_key_flags``: the missing-key labels, ascending."""
    missing_customer = F.col("customer_id").isNull() | F.col("_has_customer").isNull()
    missing_product = F.col("product_id").isNull() | F.col("_has_product").isNull()
    labels = F.array(
        F.when(missing_customer, F.lit("missing_customer")),
        F.when(missing_product, F.lit("missing_product")),
    )
    return F.filter(labels, lambda x: x.isNotNull())


def attach_key_flags(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join flags saying whether each row's customer and product exist.

    The dimension keys are made distinct first, so a key repeated in a
    dimension never multiplies rows.  Left joins (rather than anti joins)
    also work for a stream joined to static dimensions.
    """
    has_customer = (
        customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .withColumn("_has_customer", F.lit(True))
    )
    has_product = (
        products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .withColumn("_has_product", F.lit(True))
    )
    return rows.join(has_customer, "customer_id", "left").join(has_product, "product_id", "left")


def release(held: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Re-check held rows against corrected dimensions.

    Returns each held row with ``released`` and ``reasons_left``; a NULL key
    never resolves.
    """
    flagged = attach_key_flags(held, customers, products)
    reasons = key_reasons()
    return flagged.select(
        *[F.col(c) for c in FACT_COLUMNS],
        (F.size(reasons) == 0).alias("released"),
        reasons.alias("reasons_left"),
    )


def remediate(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Hold key breaks, repair flagged totals and clamp outlying quantities.

    Findings, statistics, medians and fences all come from the unrepaired fact.
    Rows whose customer or product is missing are left out.  Rows flagged by
    the z-score check get quantity x unit_price when both are known and it
    fits, otherwise their product's median over unflagged rows.  Quantities are
    then clamped into the fences.  The flagged ids are stored, as the medians and
    the repair both need them.
    """
    checkpoint_root(fact.sparkSession)
    zscore_ids = quality.zscore_outliers(fact).select("order_id").distinct().checkpoint(eager=True)
    medians = product_medians(fact, zscore_ids)
    stats = quality.quartiles(fact, "quantity")

    kept = attach_key_flags(fact, customers, products).where(F.size(key_reasons()) == 0).select(*FACT_COLUMNS)
    repaired = kept.join(_flag(zscore_ids, "_flagged"), "order_id", "left").join(
        medians, "product_id", "left"
    )
    total = (
        F.when(F.col("_flagged"), F.coalesce(recomputed_total(), F.col("_median"), F.col("total_amount")))
        .otherwise(F.col("total_amount"))
    )
    repaired = repaired.select(
        *[total.alias(c) if c == "total_amount" else F.col(c) for c in FACT_COLUMNS]
    )
    return clamp_iqr(repaired, "quantity", stats=stats)
