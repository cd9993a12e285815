"""Null-safe ratios and totals, and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage, returning 0 if either input is null or the denominator is zero."""
    return ratio(numerator, denominator) * 100


def total(name: str) -> Column:
    """Sum a count column, keeping its name and returning 0 for empty input."""
    return fill_null(F.sum(name), 0).alias(name)


def format_fixed_point(column: Column | str, decimal_places: int) -> Column:
    """Format a number to fixed decimal places with half-even rounding, e.g. 6.25 becomes 6.2."""
    return F.call_function("format_number", column, F.lit("0." + "0" * decimal_places))


def format_amount(column: Column | str) -> Column:
    """Format a monetary amount in plain notation with at least one decimal, e.g. 50000.0, 17.25."""
    return F.call_function("format_number", column, F.lit("0.0########"))


def round_estimate(value: Column) -> Column:
    """Round model output to four decimals to mask floating-point noise from task ordering."""
    return F.round(value, 4)
