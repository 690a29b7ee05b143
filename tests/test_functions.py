"""Cleaning rules on small hand-built values, including malformed ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    lenient_decimal,
    lenient_timestamp_ntz,
    lenient_whole_number,
    title_case,
    trim_spaces,
)


def _apply(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(F.expr(expr).alias("r")).collect()]


def test_whole_numbers_round_half_away_from_zero(spark):
    values = ["2.5", "-2.5", " 7 ", "2.0", "n/a", "one", "", None, "\t3\n", "1e5", "5.", ".5", "99999999999999999999"]
    assert _apply(spark, values, lenient_whole_number("v")) == [
        3, -3, 7, 2, None, None, None, None, 3, None, 5, 1, None,
    ]


def test_money_rounds_and_rejects_non_numerals(spark):
    values = ["1.005", "12.490", "24.99", "$12.50", "1,299.00", "N/A", "TBD", "", " ", "123456789.00", "-3.1", "99999999.995"]
    got = _apply(spark, values, lenient_decimal("v", 10, 2))
    assert got == [
        Decimal("1.01"), Decimal("12.49"), Decimal("24.99"), None, None, None, None, None, None,
        None, Decimal("-3.10"), None,
    ]


def test_timestamps_accept_iso_shapes_only(spark):
    values = [
        "2025-08-15T10:00:00+02:00",
        "2025-08-15 10:00:00",
        "2025-08-15",
        "2025-08-15T10:00:00.123456789Z",
        " 2025-08-15 10:00:00 ",
        "2025-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "08/15/2025 10:00",
        "n/a",
        "",
        None,
    ]
    assert _apply(spark, values, lenient_timestamp_ntz("v")) == [
        dt.datetime(2025, 8, 15, 10, 0),
        dt.datetime(2025, 8, 15, 10, 0),
        dt.datetime(2025, 8, 15, 0, 0),
        dt.datetime(2025, 8, 15, 10, 0, 0, 123456),
        dt.datetime(2025, 8, 15, 10, 0),
        None, None, None, None, None, None,
    ]


def test_title_case_breaks_on_space_and_punctuation_but_not_apostrophe(spark):
    values = [" mary-jane ", "O'DARA", "ÖZKAN", "\tbob", "ValElzel", "home & kitchen", "", None]
    assert _apply(spark, values, title_case(trim_spaces("v"))) == [
        "Mary-Jane", "O'dara", "Özkan", "\tBob", "Valelzel", "Home & Kitchen", "", None,
    ]
