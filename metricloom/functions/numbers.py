"""Numeric aggregation, rounding and formatting helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def one_if(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*column_names: str) -> list[Column]:
    """Aggregate each column with ``total``, preserving its name."""
    return [total(name).alias(name) for name in column_names]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage truncated to an integer."""
    return integer_divide(numerator * 100, denominator).cast("int")


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals by scaling it and rounding ties to even.

    This matches NumPy. ``bround`` uses the decimal representation instead and gives different
    results for values such as 23/40.
    """
    scale = float(10**places)
    return F.rint(value * scale) / scale


def format_fixed_point(value: Column, places: int, suffix: str = "") -> Column:
    """Format a value with a fixed number of decimal places, preserving nulls."""
    formatted = F.format_string(f"%.{places}f", round_half_even(value, places))
    return F.when(value.isNotNull(), F.concat(formatted, F.lit(suffix)))
