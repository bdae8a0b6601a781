"""Sums and ratios with explicit handling of nulls, division by zero and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def clip_lower(value: ColumnOrName, lower_bound: int) -> Column:
    return F.greatest(as_column(value), F.lit(lower_bound))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def totals(*column_names: str) -> list[Column]:
    """Apply `total` to each column, keeping its name."""
    return [total(name).alias(name) for name in column_names]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return safe_divide(as_column(numerator) * 100, denominator)


def mean(value: ColumnOrName) -> Column:
    """Compute an unrounded mean. Spark's built-in ``avg`` rounds decimals to the input scale plus four."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact quotient rounded half away from zero, or null when the denominator is 0.

    Decimal division already rounds its result, and double rounding can turn 0.00499999 into 0.01.
    Subtracting the remainder first makes the division exact, truncated to ``places + 1`` decimal places.
    """
    scale_factor = F.lit(Decimal(10 ** (places + 1)))
    scaled = as_column(numerator) * scale_factor
    nonzero_denominator = F.when(as_column(denominator) != 0, as_column(denominator))
    truncated = (scaled - scaled % nonzero_denominator) / nonzero_denominator
    return F.round(truncated / scale_factor, places).cast(f"decimal(28,{places})")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return rounded_ratio(as_column(numerator) * 100, denominator)
