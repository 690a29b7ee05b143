"""Declared schemas of the raw exports and specifications of the constrained star tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(10,2)": DecimalType(10, 2),
    "DECIMAL(12,2)": DecimalType(12, 2),
    "DECIMAL(38,2)": DecimalType(38, 2),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _struct(*columns: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])

RAW_CUSTOMERS = _struct(
    ("customer_id", "BIGINT"),
    ("first_name", "STRING"),
    ("last_name", "STRING"),
    ("email", "STRING"),
    ("city", "STRING"),
    ("state", "STRING"),
    ("country", "STRING"),
    ("created_at", "STRING"),
)
RAW_PRODUCTS = _struct(
    ("product_id", "BIGINT"),
    ("product_name", "STRING"),
    ("category", "STRING"),
    ("brand", "STRING"),
    ("unit_price", "STRING"),
    ("created_at", "STRING"),
)
RAW_DATE_DIM = _struct(
    ("date_id", "BIGINT"),
    ("calendar_date", "DATE"),
    ("year", "INT"),
    ("month", "INT"),
    ("day", "INT"),
    ("day_of_week", "STRING"),
    ("is_weekend", "BOOLEAN"),
)
RAW_ORDERS = _struct(
    ("order_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("product_id", "BIGINT"),
    ("date_id", "BIGINT"),
    ("quantity", "STRING"),
    ("unit_price", "STRING"),
    ("total_amount", "STRING"),
    ("order_status", "STRING"),
    ("created_at", "STRING"),
    ("source_file", "STRING"),
    ("ingested_at", "TIMESTAMP_NTZ"),
)
CLICK_MESSAGES = _struct(
    ("message_id", "BIGINT"),
    ("topic_partition", "INT"),
    ("received_at", "TIMESTAMP_NTZ"),
    ("payload", "STRING"),
)
SUPPORT_TICKETS = _struct(
    ("ticket_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("order_id", "BIGINT"),
    ("subject", "STRING"),
    ("body", "STRING"),
    ("status", "STRING"),
    ("priority", "STRING"),
    ("channel", "STRING"),
    ("tags", "ARRAY<STRING>"),
    ("created_at", "TIMESTAMP_NTZ"),
    ("updated_at", "TIMESTAMP_NTZ"),
    ("synced_at", "TIMESTAMP_NTZ"),
    ("is_deleted", "BOOLEAN"),
)

# Typed model schemas shared by the staging models, dimensions and fact.
CUSTOMERS = _struct(
    ("customer_id", "BIGINT"),
    ("first_name", "STRING"),
    ("last_name", "STRING"),
    ("email", "STRING"),
    ("city", "STRING"),
    ("state", "STRING"),
    ("country", "STRING"),
    ("created_at", "TIMESTAMP_NTZ"),
)
PRODUCTS = _struct(
    ("product_id", "BIGINT"),
    ("product_name", "STRING"),
    ("category", "STRING"),
    ("brand", "STRING"),
    ("unit_price", "DECIMAL(10,2)"),
    ("created_at", "TIMESTAMP_NTZ"),
)
DATES = RAW_DATE_DIM
ORDERS = _struct(
    ("order_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("product_id", "BIGINT"),
    ("date_id", "BIGINT"),
    ("quantity", "BIGINT"),
    ("unit_price", "DECIMAL(10,2)"),
    ("total_amount", "DECIMAL(12,2)"),
    ("order_status", "STRING"),
    ("created_at", "TIMESTAMP_NTZ"),
)
DAILY_SALES = _struct(
    ("date_id", "BIGINT"),
    ("calendar_date", "DATE"),
    ("total_qty", "BIGINT"),
    ("total_sales", "DECIMAL(38,2)"),
    ("order_count", "BIGINT"),
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    name: str


@dataclass(frozen=True)
class TableSpec:
    """A constrained star table: schema, key, required columns, defaults and checks.

    ``defaults`` maps a column to SQL expression text evaluated at load time;
    ``now`` in that text is replaced by the load-time literal.  ``checks`` maps
    a constraint name to a SQL predicate that must not be false.
    """

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DIM_CUSTOMERS_SPEC = TableSpec(
    name="dim_customers",
    schema=CUSTOMERS,
    key="customer_id",
    required=("first_name", "last_name", "email"),
    unique=("email",),
    defaults={"created_at": "now"},
)
DIM_PRODUCTS_SPEC = TableSpec(
    name="dim_products",
    schema=PRODUCTS,
    key="product_id",
    required=("product_name", "unit_price"),
    defaults={"created_at": "now"},
)
DIM_DATE_SPEC = TableSpec(
    name="dim_date",
    schema=DATES,
    key="date_id",
    required=("calendar_date",),
    defaults={"is_weekend": "false"},
)
FACT_ORDERS_SPEC = TableSpec(
    name="fact_orders",
    schema=ORDERS,
    key="order_id",
    required=("customer_id", "product_id", "date_id", "quantity", "unit_price", "total_amount"),
    defaults={"order_status": "'COMPLETED'", "created_at": "now"},
    checks={
        "quantity_positive": "quantity > 0",
        "price_non_negative": "unit_price >= 0",
        "total_matches": "total_amount = quantity * unit_price",
    },
    foreign_keys=(
        ForeignKey("customer_id", "dim_customers", "customer_id", "fk_customer"),
        ForeignKey("product_id", "dim_products", "product_id", "fk_product"),
        ForeignKey("date_id", "dim_date", "date_id", "fk_date"),
    ),
)

STAR_SPECS = {
    spec.name: spec
    for spec in (DIM_CUSTOMERS_SPEC, DIM_PRODUCTS_SPEC, DIM_DATE_SPEC, FACT_ORDERS_SPEC)
}
