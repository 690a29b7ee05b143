"""Staging models: row-preserving, typed cleanup of each raw export.

Every staging model keeps exactly one output row per input row; nothing is
filtered or deduplicated.  Input columns may be typed or plain text: each rule
casts to text before parsing.  Column rules are SQL expression text so the
same definitions also publish the models as catalog views (``select_sql``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.parsing import (
    lenient_decimal,
    lenient_timestamp_ntz,
    lenient_whole_number,
)
from starmart.functions.text import blank_to_null, title_case, trim_spaces

Columns = list[tuple[str, str]]

STG_CUSTOMERS_COLUMNS: Columns = [
    ("customer_id", "cast(customer_id AS BIGINT)"),
    ("first_name", title_case(trim_spaces("first_name"))),
    ("last_name", title_case(trim_spaces("last_name"))),
    ("email", f"lower({trim_spaces('email')})"),
    ("city", blank_to_null(trim_spaces("city"))),
    ("state", blank_to_null(trim_spaces("state"))),
    ("country", blank_to_null(trim_spaces("country"))),
    ("created_at", lenient_timestamp_ntz("created_at")),
]

STG_PRODUCTS_COLUMNS: Columns = [
    ("product_id", "cast(product_id AS BIGINT)"),
    ("product_name", title_case("product_name")),
    ("category", title_case("category")),
    ("brand", title_case("brand")),
    ("unit_price", lenient_decimal("unit_price", 10, 2)),
    ("created_at", lenient_timestamp_ntz("created_at")),
]

STG_ORDERS_COLUMNS: Columns = [
    ("order_id", "cast(order_id AS BIGINT)"),
    ("customer_id", "cast(customer_id AS BIGINT)"),
    ("product_id", "cast(product_id AS BIGINT)"),
    ("date_id", "cast(date_id AS BIGINT)"),
    ("quantity", lenient_whole_number("quantity")),
    ("unit_price", lenient_decimal("unit_price", 10, 2)),
    ("total_amount", lenient_decimal("total_amount", 12, 2)),
    ("order_status", "coalesce(order_status, 'COMPLETED')"),
    ("created_at", lenient_timestamp_ntz("created_at")),
]


def select_exprs(columns: Columns) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns]


def select_sql(columns: Columns, source: str) -> str:
    """``SELECT`` text applying ``columns`` to the relation named ``source``."""
    return "SELECT " + ",\n       ".join(select_exprs(columns)) + f"\nFROM {source}"


def stg_customers(raw: DataFrame) -> DataFrame:
    """Typed id; trimmed, title-cased names; trimmed lower-case email; blank geography as NULL."""
    return raw.selectExpr(*select_exprs(STG_CUSTOMERS_COLUMNS))


def stg_products(raw: DataFrame) -> DataFrame:
    """Typed id; name, category and brand title-cased but not trimmed; lenient price and time."""
    return raw.selectExpr(*select_exprs(STG_PRODUCTS_COLUMNS))


def stg_orders(raw: DataFrame) -> DataFrame:
    """Typed keys; lenient quantity, money and time; a NULL status reads as COMPLETED."""
    return raw.selectExpr(*select_exprs(STG_ORDERS_COLUMNS))


def parse_measures(raw_orders: DataFrame) -> DataFrame:
    """The text measures of exported orders parsed into quantity and two-decimal money."""
    return raw_orders.selectExpr(
        "order_id",
        "source_file",
        f"{lenient_whole_number('quantity')} AS quantity",
        f"{lenient_decimal('unit_price', 10, 2)} AS unit_price",
        f"{lenient_decimal('total_amount', 12, 2)} AS total_amount",
    )


def parse_created_at(raw_orders: DataFrame) -> DataFrame:
    """The exported creation-time text beside its parsed zone-less timestamp."""
    return raw_orders.selectExpr(
        "order_id",
        "source_file",
        "cast(created_at AS STRING) AS created_at_text",
        f"{lenient_timestamp_ntz('created_at')} AS created_at",
    )


def normalize_names(raw_customers: DataFrame) -> DataFrame:
    """Customer names trimmed and title-cased, emails trimmed and lower-cased."""
    wanted = {"customer_id", "first_name", "last_name", "email"}
    return raw_customers.selectExpr(
        *select_exprs([(n, e) for n, e in STG_CUSTOMERS_COLUMNS if n in wanted])
    )
