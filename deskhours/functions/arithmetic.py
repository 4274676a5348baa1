"""Exact integer arithmetic.

Reported hours have two decimals and often fall exactly on a rounding tie, where floating-point
error would decide the last digit. They are therefore kept as integer hundredths until output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    denominator = F.lit(denominator)
    return F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )


def rounded_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, rounding half away from zero. Return null unless the divisor is positive."""
    divisor = F.when(F.lit(denominator) > 0, denominator)
    magnitude = F.call_function("div", 2 * F.abs(numerator) + divisor, 2 * divisor)
    return F.signum(numerator).cast("long") * magnitude


def to_hundredths(hours: Column | str) -> Column:
    """Convert a value with two decimal places to integer hundredths."""
    return F.round(as_column(hours) * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    return hundredths / 100


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(as_column(value), F.lit(0))
