"""Numeric parsing and arithmetic helpers. Parsers return null for malformed input instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return col(column) if isinstance(column, str) else column


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column | str) -> Column:
    """Parse a signed 64-bit integer."""
    return _cast_if_matches(text, "-?[0-9]+", "bigint")


def parse_quantity(text: Column | str, digits: int = 9, signed: bool = False) -> Column:
    """Parse a count or duration of up to ``digits`` digits. Accepts digits only, plus a leading minus if ``signed``."""
    return _cast_if_matches(
        text, f"{'-?' if signed else ''}[0-9]{{1,{digits}}}", "bigint"
    )


def parse_decimal(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number like ``-7.5``. Surrounding spaces are allowed; exponents, decimal commas and ``NaN`` are not."""
    return _cast_if_matches(text, r" *-?[0-9]+(\.[0-9]+)? *", data_type)


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(column), lit(0))


def one_if(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
