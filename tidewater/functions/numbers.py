"""Numeric expressions: missing values, thresholds and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise be treated as a large value."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and positive or negative infinity with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def binarize(value: Column, threshold: float) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for null or NaN."""
    return (nan_to_null(value) >= threshold).cast("int")


def adjust_count(estimate: Column, clip: Column | bool = True) -> Column:
    """Return the conservative count `floor(estimate) - 1`, clipping negative results to 0 where `clip` is true."""
    count = F.floor(finite_or_null(estimate)) - 1
    return F.when((count < 0) & clip, 0).otherwise(count)


def round_even(value: Column, digits: int = 0) -> Column:
    """Round half to even (banker's rounding) to avoid upward bias in sums of rounded values."""
    return F.bround(value, digits)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` up to the nearest multiple of `step`."""
    return value + F.pmod(-value, F.lit(step))
