"""Numeric and currency parsing for string columns, and rounding for the reports."""

from __future__ import annotations

import sys
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, replace, when

# Currency symbols and the thousands separator, stripped from amounts before parsing.
MONEY_SYMBOLS = "$£,"

# Character allowlist. Spark's cast validates the syntax, but also accepts "NaN", "1d" or "0x1p3".
_NUMBER_CHARACTERS = "-+0-9.eE "

HALF_TOLERANCE = 1e-5
ZERO_TOLERANCE = 1e-6


def parse_number(column: str, ignoring: str = "") -> Column:
    """Parse a string column as a finite decimal number, returning null for invalid values.

    Leading and trailing spaces are ignored, as is every occurrence of the symbols in `ignoring`.
    """
    cleaned = raw = col(column)
    for symbol in ignoring:
        cleaned = replace(cleaned, lit(symbol))
    value = cleaned.try_cast("double")
    escaped_symbols = "".join(f"\\{symbol}" for symbol in ignoring)
    has_valid_chars = raw.rlike(rf"^[{_NUMBER_CHARACTERS}{escaped_symbols}]++\z")
    return when(
        has_valid_chars & value.between(-sys.float_info.max, sys.float_info.max), value
    )


def parse_money(column: str) -> Column:
    """Parse an amount such as "$1,040.00" or "-£8". Currencies are not converted."""
    return parse_number(column, ignoring=MONEY_SYMBOLS)


def parse_integer(column: str, data_type: Literal["int", "bigint"] = "int") -> Column:
    """Parse a number and truncate it toward zero, returning null if it overflows `data_type`."""
    value = parse_number(column)
    if data_type == "int":
        return value.try_cast(data_type)
    # Doubles lose precision for large BIGINTs, so integer strings are cast directly.
    truncated = when(F.abs(value) < 2.0**63, value).try_cast(data_type)
    return when(value.isNotNull(), coalesce(col(column).try_cast(data_type), truncated))


def round_half_even(column: str) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding).

    A value within `HALF_TOLERANCE` of a midpoint is treated as a tie. Otherwise, the summation
    order across partitions could change a result by one. Adding zero normalizes -0.0 to 0.0.
    """
    half = f"rint({column} * 2) / 2"
    return expr(
        f"rint(if(abs({column} - {half}) <= {HALF_TOLERANCE}D, {half}, {column})) + 0D"
    )


def snap_to_zero(value: Column) -> Column:
    """Set values within `ZERO_TOLERANCE` of zero to 0.0 to remove floating-point error."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
