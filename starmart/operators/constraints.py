"""Declared constraints of the star tables, evaluated as DataFrame queries.

Parquet tables do not enforce NOT NULL, keys or CHECK constraints, so each is
a query that returns its violations.  ``annotate`` attaches, per row, the list
of constraints the row breaks; loading keeps rows whose list is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import TableSpec


def _names_where(conditions: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true (NULL conditions count as false)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions])
    return F.filter(flagged, lambda x: x.isNotNull())


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, required column) whose value is NULL: table_name, constraint_name, row_key."""
    reasons = _names_where([(f"not_null:{c}", F.col(c).isNull()) for c in spec.required])
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.explode(reasons).alias("constraint_name"),
        F.col(spec.key).cast("bigint").alias("row_key"),
    )


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each primary-key (or unique) value held by more than one row, with its row count.

    key_value is the value as text.  NULL is never a repeat.
    """
    parts = []
    for column, constraint in [(spec.key, "primary_key")] + [(u, f"unique_{u}") for u in spec.unique]:
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(constraint).alias("constraint_name"),
                F.col(column).cast("string").alias("key_value"),
                "n",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_conditions(spec: TableSpec) -> list[tuple[str, Column]]:
    """(name, violated) per CHECK constraint; a predicate that is NULL passes."""
    return [(name, ~F.coalesce(F.expr(pred), F.lit(True))) for name, pred in spec.checks.items()]


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, failing check): order key and constraint name."""
    return df.select(
        F.col(spec.key),
        F.explode(_names_where(check_conditions(spec))).alias("constraint_name"),
    )


def foreign_key_violations(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per row and non-NULL foreign key that matches no parent key.

    Each check is an anti join against the parent's key column; repeated parent
    keys do not multiply rows.
    """
    parts = []
    for fk in spec.foreign_keys:
        parent_keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        parts.append(
            df.where(F.col(fk.column).isNotNull())
            .select(spec.key, fk.column)
            .join(parent_keys, fk.column, "left_anti")
            .select(
                spec.key,
                F.lit(fk.name).alias("constraint_name"),
                F.col(fk.column).cast("bigint").alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_values(df: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Distinct stored values of ``column`` between the least and the greatest in ``df``.

    The bounds are known before the stored table is read, so files and row groups outside them are
    skipped; ids handed out in increasing order leave only the newest to read.
    """
    least, greatest = df.agg(F.min(column), F.max(column)).first()
    return stored.select(column).where(F.col(column).between(F.lit(least), F.lit(greatest))).distinct()


def annotate(
    df: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add ``violations``: the constraints each row breaks, in a fixed order.

    With ``stored``, the rows of the table that ``df`` is to be appended to, keys and
    unique values must be new there too; those that aren't are named ``stored_...``.

    Row-level checks (required columns, CHECK predicates) are column
    expressions.  Repeated keys come from an aggregation joined back on the
    key, and foreign keys from left joins to the distinct accepted parent keys,
    so no row is multiplied and no key's rows are gathered into one task.
    """
    row_level = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    row_level += check_conditions(spec)

    out = df
    flags: list[tuple[str, Column]] = list(row_level)
    for i, column in enumerate([spec.key] + list(spec.unique)):
        name = "primary_key" if i == 0 else f"unique_{column}"
        flag = f"_dup_{i}"
        repeated = (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(column, F.lit(True).alias(flag))
        )
        out = out.join(repeated, column, "left")
        flags.append((name, F.coalesce(F.col(flag), F.lit(False))))
        if stored is not None:
            known = _stored_values(df, stored, column).withColumn(f"_stored_{i}", F.lit(True))
            out = out.join(known, column, "left")
            flags.append((f"stored_{name}", F.coalesce(F.col(f"_stored_{i}"), F.lit(False))))
    for j, fk in enumerate(spec.foreign_keys if parents else ()):
        flag = f"_fk_{j}"
        parent_keys = (
            parents[fk.parent]
            .select(F.col(fk.parent_column).alias(fk.column))
            .where(F.col(fk.column).isNotNull())
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        out = out.join(parent_keys, fk.column, "left")
        flags.append((fk.name, F.col(fk.column).isNotNull() & F.col(flag).isNull()))
    return out.select(*[F.col(c) for c in df.columns], _names_where(flags).alias("violations"))
