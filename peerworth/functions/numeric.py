"""Numeric column helpers that use null as the only representation of a missing value."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, rint, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Referencing the value twice in the condition triggers subexpression elimination, so it is evaluated once.
    return when(value - value == 0, value)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive. NaN fails because Spark orders it above infinity."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), as_column(value))


def null_if_zero(value: ColumnOrName) -> Column:
    """Replace zero with null."""
    value = as_column(value)
    return when(value != 0, value)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return (try_divide(new, old) - 1) * 100


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values such as 0.545.
    Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def row_sum(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns in the given order, treating nulls as zero."""
    zero = lit(0.0)
    return total(coalesce(value, zero) for value in values)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    non_null_count = total(isnotnull(value).cast("int") for value in values)
    return try_divide(row_sum(values), non_null_count)
