"""Numeric expressions with exact results and explicit handling of NaN and infinity."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null input. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_nan(value: ColumnOrName) -> Column:
    """Return whether the value is NaN. Unlike Spark's ``isnan``, this propagates nulls."""
    return as_column(value) == math.nan


def is_infinite(value: ColumnOrName) -> Column:
    return F.abs(value) == math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal to avoid 64-bit overflow in sums and products."""
    return as_column(value).cast("decimal(28,0)")


def divide_toward_zero(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return divide_toward_zero(dividend - F.pmod(dividend, divisor), divisor)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate integers to their exact mean, rounded to the nearest integer with ties toward positive infinity."""
    count = F.count(value)
    return floor_divide(F.sum(to_wide_decimal(value)) * 2 + count, count * 2)


def exceeds_mean(
    value: ColumnOrName, total: ColumnOrName, count: ColumnOrName, factor: float = 1
) -> Column:
    """Return whether an integer is strictly greater than ``factor * total / count``, using exact arithmetic."""
    ratio = Fraction(str(factor))
    return (
        to_wide_decimal(value) * as_column(count) * ratio.denominator
        > to_wide_decimal(total) * ratio.numerator
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum an integer array, treating null elements and null arrays as 0."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero)),
        zero,
    )
