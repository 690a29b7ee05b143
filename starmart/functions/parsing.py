"""Lenient parsers for exported text: numbers, money and timestamps.

Each function takes SQL expression text for the input and returns SQL
expression text.  A value that does not parse becomes NULL; nothing here can
fail a query.
"""

from __future__ import annotations

# ASCII white space removed around exported values: space, tab, newline,
# vertical tab, form feed, carriage return.
_WHITESPACE = "concat(' ', char(9), char(10), char(11), char(12), char(13))"

# A numeral: optional sign, then digits with at most one decimal point and at
# least one digit.  Thousands separators, currency signs and exponents are not
# numerals.
NUMERAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# ISO date, or ISO date and time with an optional fraction of 1 to 9 digits and
# an optional zone suffix.  Groups: 1 date, 3 time, 4 fraction, 5 zone.
ISO_TIMESTAMP_PATTERN = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "([ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


# A full date and time with a zone; seconds and their fraction may be left out.
ISO_INSTANT_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
)


def strip_whitespace(expr: str) -> str:
    """Text of ``expr`` without leading or trailing ASCII white space."""
    return f"btrim(cast({expr} AS STRING), {_WHITESPACE})"


def lenient_whole_number(expr: str) -> str:
    """Numeral rounded half away from zero to a whole number; NULL outside bigint."""
    text = strip_whitespace(expr)
    return (
        f"CASE WHEN {text} RLIKE '{NUMERAL_PATTERN}' "
        f"THEN try_cast(try_cast({text} AS DECIMAL(38,0)) AS BIGINT) END"
    )


def lenient_decimal(expr: str, precision: int, scale: int) -> str:
    """Numeral rounded half away from zero to ``scale`` places; NULL when it does not fit."""
    text = strip_whitespace(expr)
    return (
        f"CASE WHEN {text} RLIKE '{NUMERAL_PATTERN}' "
        f"THEN try_cast({text} AS DECIMAL({precision},{scale})) END"
    )


def lenient_timestamp_ntz(expr: str) -> str:
    """ISO date or date-time as a zone-less timestamp.

    A date alone is midnight.  A fraction is cut to microseconds, not rounded.
    A zone suffix is dropped without shifting the wall-clock time.  Impossible
    dates or times and any other shape give NULL.

    One pattern match validates the shape; the zone suffix and any fraction
    digits past microseconds are then removed by position, which is much
    cheaper than extracting groups with further pattern matches.  (In a valid
    shape, a sign six characters from the end can only start a zone offset.)
    """
    text = strip_whitespace(expr)
    without_zone = (
        f"CASE WHEN endswith({text}, 'Z') THEN left({text}, length({text}) - 1) "
        f"WHEN length({text}) > 19 AND substr({text}, -6, 1) IN ('+', '-') "
        f"THEN left({text}, length({text}) - 6) "
        f"ELSE {text} END"
    )
    return (
        f"CASE WHEN {text} RLIKE '{ISO_TIMESTAMP_PATTERN}' "
        f"THEN try_cast(left({without_zone}, 26) AS TIMESTAMP_NTZ) END"
    )


def iso_instant(expr: str) -> str:
    """ISO date and time with 'Z' or an offset as an instant (timestamp); anything else gives NULL."""
    return f"CASE WHEN {expr} RLIKE '{ISO_INSTANT_PATTERN}' THEN try_cast({expr} AS TIMESTAMP) END"
