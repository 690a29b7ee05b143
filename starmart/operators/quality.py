"""Data-quality checks: column tests, statistics, outliers, key breaks and the gate.

Checks return offending rows (or a summary) as a DataFrame; an empty result
means the check passes.  Nothing here collects fact rows to the driver: only
``enforce_gate`` collects, and it collects the three-row gate summary.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Names of the scheduled checks, in report order.
IQR_CHECK = "iqr_quantity"
ZSCORE_CHECK = "zscore_amount"
FK_CHECK = "fk_breaks"
CHECKS = (IQR_CHECK, ZSCORE_CHECK, FK_CHECK)

# Fixed remediation advice per check.
SUGGESTIONS = {
    ZSCORE_CHECK: "Recompute TOTAL_AMOUNT as QUANTITY * UNIT_PRICE or replace with product median.",
    IQR_CHECK: "Clamp quantity to IQR bounds or send to manual review.",
    FK_CHECK: "Verify upstream dimension load; quarantine row until resolved.",
}

# Environment setting that decides whether findings fail the run, and the
# lower-cased values that mean "fail".
FAIL_SETTING = "DQ_FAIL_ON_ISSUE"
FAIL_VALUES = ("1", "true", "yes")


class DataQualityError(RuntimeError):
    """Raised after reporting when the gate fails."""

    def __init__(self, message: str, summary: list[dict]):
        super().__init__(message)
        self.summary = summary


# Declared column tests of the models: model -> column -> tests.
DECLARED_TESTS: dict[str, dict[str, list[str]]] = {
    "stg_customers": {"customer_id": ["not_null", "unique"], "email": ["not_null"]},
    "stg_products": {"product_id": ["not_null", "unique"]},
    "stg_orders": {"order_id": ["not_null", "unique"]},
    "dim_customers": {"customer_id": ["not_null", "unique"]},
    "dim_products": {"product_id": ["not_null", "unique"]},
    "dim_date": {"date_id": ["not_null", "unique"]},
    "fact_orders": {"order_id": ["not_null", "unique"]},
}

# ---------------------------------------------------------------- column tests


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: str | Iterable[str], count_name: str = "n") -> DataFrame:
    """Each non-NULL value (or combination) held by more than one row, with its row count.

    A partial aggregation runs before the shuffle, so even a value held by a
    large share of rows reaches the final aggregation as one row per task.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def non_negative(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def shared_values(df: DataFrame, value: str, owner: str) -> DataFrame:
    """Each non-NULL ``value`` held by at least two distinct ``owner`` ids.

    Rows are first reduced to distinct (value, owner) pairs, so repeated
    snapshots of one owner count once and a hot value reaches the final
    aggregation already deduplicated.  Returns the value, the ascending owner
    ids and their number.
    """
    pairs = df.where(F.col(value).isNotNull() & F.col(owner).isNotNull()).select(value, owner).distinct()
    return (
        pairs.groupBy(value)
        .agg(F.sort_array(F.collect_list(owner)).alias(f"{owner}s"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def null_rate(df: DataFrame, column: str) -> DataFrame:
    """One row: share of rows whose ``column`` is NULL, as double; NULL for no rows."""
    return df.agg(
        F.try_divide(F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
        .cast("double")
        .alias("null_rate")
    )


def null_rate_profile(models: dict[str, DataFrame]) -> DataFrame:
    """Row count and null rate of every column of every model, one scan per model."""
    parts = []
    for model, df in models.items():
        columns = df.columns
        totals = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.try_divide(F.col(f"_null_{i}"), F.col("_rows"))
                        .cast("double")
                        .alias("null_rate"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
        parts.append(
            totals.select(F.lit(model).alias("model"), F.col("_rows").alias("rows"), rows.alias("r"))
            .select("model", "r.column_name", "rows", "r.null_rate")
        )
    return union_all(parts)


def column_tests(models: dict[str, DataFrame], suite: dict[str, dict[str, list[str]]]) -> DataFrame:
    """Run declared not_null and unique tests; one row per test with its failures.

    ``suite`` maps model -> column -> tests.  Per model, one aggregation by the
    tested key computes both tests on that key (partial aggregation first, so a
    hot key costs one row per task); not_null tests on other columns ride
    along in the same aggregation.
    """
    parts = []
    for model, columns in suite.items():
        df = models[model]
        for column, tests in columns.items():
            if "unique" in tests:
                per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                summary = per_value.agg(
                    F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
                    .alias("not_null"),
                    F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).alias("unique"),
                )
            else:
                summary = df.agg(
                    F.count_if(F.col(column).isNull()).alias("not_null"),
                    F.lit(0).cast("bigint").alias("unique"),
                )
            rows = F.explode(
                F.array(
                    *[
                        F.struct(F.lit(t).alias("test"), F.col(t).cast("bigint").alias("failures"))
                        for t in tests
                    ]
                )
            )
            parts.append(
                summary.select(
                    F.lit(model).alias("model"), F.lit(column).alias("column_name"), rows.alias("r")
                ).select("model", "column_name", "r.test", "r.failures")
            )
    return union_all(parts)


# ---------------------------------------------------------------- statistics


def quartiles(df: DataFrame, column: str = "quantity") -> DataFrame:
    """One row: exact, interpolated 25th and 75th percentiles of ``column`` as doubles.

    Values are first counted per distinct value (a distributed, partially
    aggregated shuffle); the exact percentile then runs over the distinct
    values with their counts as frequencies, so its memory grows with the
    number of distinct values, not with rows.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    q = counts.agg(
        F.percentile(F.col("_v").cast("double"), [0.25, 0.75], F.col("_w")).alias("_q")
    )
    return q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def grouped_medians(df: DataFrame, groups: list[str], value: str, width: int) -> DataFrame:
    """Exact ``median`` of a whole-number column for each group, as a double; groups without values have no row.

    Rows are counted in ranges of ``width`` values first.  Only the one or two ranges around the
    middle are then looked at value by value, so no task needs all values of a group.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*groups).alias("g"), F.col(value).alias("v"), F.expr(f"{value} div {width}").alias("r"))
    ranges = rows.groupBy("g", "r").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("g")
    placed = ranges.select("g", "r", "n", (F.sum("n").over(group.orderBy("r")) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total"))
    # The places of the two middle rows, from 0; they are the same if the number of rows is odd.
    low, high = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = placed.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low))
    first = middle.groupBy("g").agg(F.min("before").alias("start"), F.first("total").alias("total"))
    values = rows.join(middle.select("g", "r"), ["g", "r"], "left_semi").groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    end = F.sum("n").over(group.orderBy("v")) + F.col("start")
    ordered = values.join(first, "g").select("g", "v", "n", "total", end.alias("end"))
    at = lambda place: F.max(F.when((F.col("end") > place) & (F.col("end") - F.col("n") <= place), F.col("v")))
    return ordered.groupBy("g").agg(((at(low) + at(high)) / F.lit(2.0)).alias("median")).select("g.*", "median")


#: Values of a range that one task sorts in the last step of ``exact_percentiles``.
SORTED_VALUES = 100_000


def exact_percentiles(df: DataFrame, column: str, shares: list[float], sorted_values: int = SORTED_VALUES) -> list[float | None]:
    """Exact, interpolated percentiles of ``column`` as doubles, in memory that doesn't grow with the data.

    For a column with more distinct values than one task can hold.  Each pass looks for a wanted rank
    only between two values that enclose it.  A sketch of fixed size proposes the next two, and exact
    counts tell on which side of each the rank lies, so a poor proposal costs a pass and never a
    wrong result.  A range that is down to ``sorted_values`` rows is sorted.  Every pass leaves
    about a thousandth of the rows.  NULL and NaN don't count; without other values the result is None.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    n = values.count()
    if not n:
        return [None] * len(shares)
    places = [share * (n - 1) for share in shares]
    ranks = sorted({int(p) for p in places} | {min(int(p) + 1, n - 1) for p in places})
    found: dict[int, float] = {}
    for rank in ranks:
        if rank not in found:
            found |= _values_around(values, rank, n, ranks, sorted_values)
    between = lambda p: found[int(p)] + (p - int(p)) * (found[min(int(p) + 1, n - 1)] - found[int(p)])
    return [between(p) for p in places]


def _values_around(values: DataFrame, rank: int, n: int, ranks: list[int], sorted_values: int) -> dict[int, float]:
    """The value at ``rank``, and those at other ``ranks`` that turn up with it."""
    inside, before = values, 0  # rows still in question, and the number of rows below them
    while n > sorted_values:
        share, width = (rank - before) / n, 0.0005
        low, high = inside.agg(F.percentile_approx("v", [max(0.0, share - width), min(1.0, share + width)], 10_000)).first()[0]
        below, at_low, between, at_high = inside.agg(
            F.count_if(F.col("v") < low), F.count_if(F.col("v") == low),
            F.count_if((F.col("v") > low) & (F.col("v") < high)), F.count_if(F.col("v") == high),
        ).first()
        starts = {low: (before + below, at_low), high: (before + below + at_low + between if high > low else before + below, at_high)}
        for value, (first, count) in starts.items():
            if first <= rank < first + count:
                return {r: value for r in ranks if first <= r < first + count}
        if rank < before + below:
            inside, n = inside.where(F.col("v") < low), below
        elif rank < starts[high][0]:
            inside, before, n = inside.where((F.col("v") > low) & (F.col("v") < high)), before + below + at_low, between
        else:
            before = sum(starts[high])
            inside, n = inside.where(F.col("v") > high), n - below - (at_low + between + at_high if high > low else at_low)
    ordered = inside.agg(F.sort_array(F.collect_list("v"))).first()[0]
    return {r: ordered[r - before] for r in ranks if before <= r < before + n}


def approx_quartiles(df: DataFrame, column: str = "quantity", relative_error: float = 0.01) -> DataFrame:
    """One row: approximate quartiles whose rank error is at most ``relative_error`` x n.

    ``percentile_approx`` keeps a fixed-size sketch per task and merges the
    sketches, so memory does not grow with rows or distinct values.  The sketch
    is asked for a tenth of the allowed error.
    """
    accuracy = max(1, int(round(10.0 / relative_error)))
    q = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), [0.25, 0.75], accuracy).alias("_q")
    )
    return q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def group_stats(df: DataFrame, column: str = "total_amount", by: str = "product_id") -> DataFrame:
    """Mean and sample standard deviation of ``column`` per ``by``, as doubles."""
    return df.groupBy(by).agg(*_group_measures(column))


def _group_measures(column: str) -> list[Column]:
    value = F.col(column).cast("double")
    return [F.avg(value).alias("mean_amt"), F.stddev_samp(value).alias("std_amt")]


# ---------------------------------------------------------------- outliers


def one_row(stats: DataFrame) -> Column:
    """A one-row DataFrame as a single struct-valued scalar subquery.

    Every field read from the returned column refers to the same subquery, so
    the statistics are computed once however often they are used.
    """
    return stats.select(F.struct(*stats.columns)).scalar()


def iqr_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    spread = q3 - q1
    return q1 - F.lit(k) * spread, q3 + F.lit(k) * spread


def iqr_outliers(
    df: DataFrame,
    column: str = "quantity",
    k: float = 1.5,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Rows strictly outside [q1 - k IQR, q3 + k IQR], with the quartiles on every row.

    ``stats`` is a one-row (q1, q3) DataFrame, exact quartiles by default.  The
    quartiles enter the filter as one scalar subquery, computed once.
    """
    stats = quartiles(df, column) if stats is None else stats
    quartile = one_row(stats)
    q1, q3 = quartile["q1"], quartile["q3"]
    lo, hi = iqr_fences(q1, q3, k)
    value = F.col(column)
    return df.where((value < lo) | (value > hi)).select(
        "order_id", value.alias(column), q1.alias("q1"), q3.alias("q3")
    )


def zscore_outliers(
    df: DataFrame,
    column: str = "total_amount",
    by: str = "product_id",
    threshold: float = 3.0,
) -> DataFrame:
    """Rows at least ``threshold`` sample deviations from their group's mean.

    Statistics are aggregated per group and joined back on the group key, so a
    hot group is reduced by partial aggregation rather than sent to one task as
    a window would.  The inner join drops rows with a NULL group key.  A NULL or
    zero deviation scores 0, and a NULL value is never flagged.

    Spark splits a hot group in a join only if both sides are shuffled for that
    join alone.  The statistics are therefore grouped by the key inside a struct:
    their shuffle doesn't serve the join, which adds one of its own for these few
    rows.
    """
    stats = df.groupBy(F.struct(by).alias("_group")).agg(*_group_measures(column)).select(f"_group.{by}", "mean_amt", "std_amt")
    z = (
        F.when(F.col("std_amt").isNull() | (F.col("std_amt") == 0), F.lit(0.0))
        .otherwise((F.col(column).cast("double") - F.col("mean_amt")) / F.col("std_amt"))
    )
    return (
        df.where(F.col(by).isNotNull())
        .select("order_id", by, column)
        .join(stats, by, "inner")
        .select("order_id", by, column, "mean_amt", "std_amt", z.alias("zscore"))
        .where(F.col(column).isNotNull() & (F.abs(F.col("zscore")) >= threshold))
    )


def fk_breaks(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product is NULL or absent from its dimension.

    An anti join keeps fact rows with no matching key (a NULL key never
    matches).  A row breaking both keys gives two findings.
    """
    missing_customer = fact.select("order_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_anti"
    )
    missing_product = fact.select("order_id", "product_id").join(
        products.select("product_id"), "product_id", "left_anti"
    )
    return missing_customer.select(
        F.lit("missing_customer").alias("issue"), "order_id"
    ).unionByName(missing_product.select(F.lit("missing_product").alias("issue"), "order_id"))


# ---------------------------------------------------------------- findings and the gate


def dq_issues(iqr: DataFrame, zscore: DataFrame, fk: DataFrame) -> DataFrame:
    """One long table of findings: check, order_id and the other columns as JSON text."""

    def detail(df: DataFrame) -> Column:
        return F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "order_id"]))

    return union_all(
        [
            iqr.select(F.lit(IQR_CHECK).alias("check"), "order_id", detail(iqr).alias("detail")),
            zscore.select(
                F.lit(ZSCORE_CHECK).alias("check"), "order_id", detail(zscore).alias("detail")
            ),
            fk.select(F.lit(FK_CHECK).alias("check"), "order_id", detail(fk).alias("detail")),
        ]
    )


def dq_suggestions(issues: DataFrame) -> DataFrame:
    """The fixed advice for every finding; not deduplicated."""
    advice = F.lit(None).cast("string")
    for check, text in SUGGESTIONS.items():
        advice = F.when(F.col("check") == check, F.lit(text)).otherwise(advice)
    return issues.select("order_id", "check", advice.alias("suggestion"))


def should_fail(fail: bool | None = None) -> bool:
    """Explicit ``fail`` wins; otherwise the ``DQ_FAIL_ON_ISSUE`` setting, 'true' when unset."""
    if fail is not None:
        return bool(fail)
    return os.environ.get(FAIL_SETTING, "true").lower() in FAIL_VALUES


def dq_gate(issues: DataFrame, fail: bool | None = None, extra: DataFrame | None = None) -> DataFrame:
    """One row per check, always all three, with n_issues and status pass, warn or fail.

    ``extra`` optionally adds (check, n_issues) rows, for example failing
    column tests, that are graded the same way.
    """
    failing = should_fail(fail)
    spark = issues.sparkSession
    checks = spark.createDataFrame([(c, i) for i, c in enumerate(CHECKS)], "check string, _order int")
    counts = issues.groupBy("check").agg(F.count(F.lit(1)).alias("n_issues"))
    summary = checks.join(counts, "check", "left").select(
        "check", "_order", F.coalesce(F.col("n_issues"), F.lit(0)).cast("bigint").alias("n_issues")
    )
    if extra is not None:
        summary = summary.unionByName(
            extra.select("check", F.lit(len(CHECKS)).alias("_order"), F.col("n_issues").cast("bigint"))
        )
    status = (
        F.when(F.col("n_issues") == 0, F.lit("pass"))
        .otherwise(F.lit("fail" if failing else "warn"))
    )
    return summary.orderBy("_order", "check").select("check", "n_issues", status.alias("status"))


def enforce_gate(summary: DataFrame) -> list[dict]:
    """Report the gate summary, then raise ``DataQualityError`` when any status is 'fail'.

    Collects only the summary rows (one per check).
    """
    rows = [r.asDict() for r in summary.collect()]
    for r in rows:
        log.warning("data quality %s: %s issues, %s", r["check"], r["n_issues"], r["status"])
    failed = [r for r in rows if r["status"] == "fail"]
    if failed:
        names = ", ".join(f"{r['check']} ({r['n_issues']})" for r in failed)
        raise DataQualityError(f"data quality checks failed: {names}", rows)
    return rows


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
