"""Predicates and ratios for numeric columns that may contain null, NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName, as_column


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double like Spark's `round`, but several times faster.

    `round` converts every value to a decimal string. Plain arithmetic gives the same result unless
    the value is very large or close to a tie, so only those rows fall back to `round`.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled)
    use_fast_path = (
        (F.abs(scaled - nearest) < 0.499)
        & (F.abs(scaled) < 1e11)
        & F.lit(0 <= decimals <= 15)
    )
    return F.when(use_fast_path, nearest / scale).otherwise(F.round(value, decimals))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return `numerator / denominator` rounded half up, or null if the denominator is zero."""
    return round_half_up(F.try_divide(numerator, denominator), decimals)


def ratio_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return `rounded_ratio` if the denominator is positive, otherwise zero."""
    return F.when(
        as_column(denominator) > 0, rounded_ratio(numerator, denominator, decimals)
    ).otherwise(0.0)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a group's Pearson correlation, or null for a constant column (where `corr` raises)."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip a value to `[lower, upper]`, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
