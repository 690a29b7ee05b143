"""The star schema modelled lazily from the raw exports stored under one folder."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import models, staging
from starmart.sources.catalog import RawTables


class Star:
    """Staging models, dimensions, the fact and the daily mart as lazy DataFrames.

    Nothing is computed until a caller runs an action on one of them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.raw = RawTables(spark, location)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return models.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return models.dim_products(self.stg_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return models.dim_date(self.raw.date_dim)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return models.fact_orders(self.stg_orders)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return models.daily_sales(self.fact_orders, self.dim_date)

    def stored_fact(self, out: str) -> DataFrame:
        """The fact written once as Parquet under ``out`` and read back.

        Jobs that pass over the fact several times (checks, statistics,
        repairs) read this typed, columnar copy instead of parsing the raw
        export text on every pass.
        """
        path = f"{out.rstrip('/')}/fact_orders-{uuid.uuid4().hex[:12]}"
        self.fact_orders.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def models(self) -> dict[str, DataFrame]:
        """The seven published models by name."""
        return {
            "stg_customers": self.stg_customers,
            "stg_products": self.stg_products,
            "stg_orders": self.stg_orders,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
        }
