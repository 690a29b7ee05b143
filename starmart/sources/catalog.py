"""Declared sources: logical (source, table) names mapped to stored tables and schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources import schemas


class UnknownSourceError(KeyError):
    """A source or table name that is not declared."""


@dataclass(frozen=True)
class SourceTable:
    stored_name: str
    schema: StructType


# Source "raw": the exports as landed.  Logical names match case-insensitively.
SOURCES: dict[str, dict[str, SourceTable]] = {
    "raw": {
        "customers": SourceTable("raw_customers", schemas.RAW_CUSTOMERS),
        "products": SourceTable("raw_products", schemas.RAW_PRODUCTS),
        "orders": SourceTable("raw_orders", schemas.RAW_ORDERS),
        "date_dim": SourceTable("raw_date_dim", schemas.RAW_DATE_DIM),
        "click_messages": SourceTable("click_messages", schemas.CLICK_MESSAGES),
        "support_tickets": SourceTable("support_tickets", schemas.SUPPORT_TICKETS),
    },
    "analytics": {
        "dim_customers": SourceTable("dim_customers", schemas.CUSTOMERS),
        "dim_products": SourceTable("dim_products", schemas.PRODUCTS),
        "dim_date": SourceTable("dim_date", schemas.DATES),
        "fact_orders": SourceTable("fact_orders", schemas.ORDERS),
    },
}


def resolve(source: str, table: str) -> SourceTable:
    """Look up a declared table; unknown names raise instead of returning nothing."""
    tables = SOURCES.get(source.lower())
    if tables is None:
        raise UnknownSourceError(f"unknown source {source!r}")
    entry = tables.get(table.lower())
    if entry is None:
        raise UnknownSourceError(f"unknown table {table!r} in source {source!r}")
    return entry


def table_path(location: str, stored_name: str) -> str:
    return f"{location.rstrip('/')}/{stored_name}.parquet"


def read_source(spark: SparkSession, source: str, table: str, location: str) -> DataFrame:
    """Read a declared table stored as Parquet under ``location`` with its declared schema.

    No schema is inferred, and rows are returned as stored.
    """
    entry = resolve(source, table)
    return spark.read.schema(entry.schema).parquet(table_path(location, entry.stored_name))


class RawTables:
    """The raw exports stored under one folder, read by stored table name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, stored_name: str) -> DataFrame:
        """Read a declared table with its declared schema."""
        for tables in SOURCES.values():
            for entry in tables.values():
                if entry.stored_name == stored_name:
                    return self.spark.read.schema(entry.schema).parquet(table_path(self.location, stored_name))
        raise UnknownSourceError(f"undeclared table {stored_name!r}")

    @property
    def customers(self) -> DataFrame:
        return self.read("raw_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("raw_products")

    @property
    def orders(self) -> DataFrame:
        return self.read("raw_orders")

    @property
    def date_dim(self) -> DataFrame:
        return self.read("raw_date_dim")

    @property
    def click_messages(self) -> DataFrame:
        return self.read("click_messages")

    @property
    def support_tickets(self) -> DataFrame:
        return self.read("support_tickets")
