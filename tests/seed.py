"""A small star made up for the tests: five customers, products and days around a leap day, seven orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.sources import schemas

DAYS = [
    (1, dt.date(2024, 2, 28), "Wednesday", False),
    (2, dt.date(2024, 2, 29), "Thursday", False),
    (3, dt.date(2024, 3, 1), "Friday", False),
    (4, dt.date(2024, 3, 2), "Saturday", True),
    (5, dt.date(2024, 3, 3), "Sunday", True),
]

ORDERS = [
    (1, 3, 2, 1, 4, "7.25", "29.00"),
    (2, 1, 4, 1, 3, "12.00", "36.00"),
    (3, 2, 1, 2, 2, "40.50", "81.00"),
    (4, 4, 5, 3, 2, "15.00", "30.00"),
    (5, 5, 3, 4, 3, "6.10", "18.30"),
    (6, 1, 2, 4, 4, "7.25", "29.00"),
    (7, 3, 4, 5, 2, "12.00", "24.00"),
]


def calendar(spark):
    rows = [(i, d, d.year, d.month, d.day, name, weekend) for i, d, name, weekend in DAYS]
    return spark.createDataFrame(rows, schemas.RAW_DATE_DIM)


def fact(spark, rows=ORDERS):
    typed = [
        (o, c, p, d, q, None if price is None else Decimal(price), None if total is None else Decimal(total),
         "COMPLETED", dt.datetime(2024, 2, 28))
        for o, c, p, d, q, price, total in rows
    ]
    return spark.createDataFrame(typed, schemas.ORDERS)


def customers(spark, ids=(1, 2, 3, 4, 5)):
    rows = [(i, "A", "B", f"c{i}@example.test", None, None, None, None) for i in ids]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def products(spark, ids=(1, 2, 3, 4, 5)):
    rows = [(i, f"P{i}", None, None, Decimal("1.00"), None) for i in ids]
    return spark.createDataFrame(rows, schemas.PRODUCTS)
