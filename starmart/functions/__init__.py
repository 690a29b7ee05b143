"""Column-level cleaning rules, each written once as Spark SQL expression text.

The same text feeds the DataFrame staging functions (through ``F.expr``) and
the persistent catalog views that publish the models, so both paths share one
definition and stay inside whole-stage code generation.
"""

from starmart.functions.parsing import (
    iso_instant,
    lenient_decimal,
    lenient_timestamp_ntz,
    lenient_whole_number,
    strip_whitespace,
)
from starmart.functions.text import blank_to_null, title_case, trim_spaces

__all__ = [
    "blank_to_null",
    "iso_instant",
    "lenient_decimal",
    "lenient_timestamp_ntz",
    "lenient_whole_number",
    "strip_whitespace",
    "title_case",
    "trim_spaces",
]
