"""Statistics for numeric series stored in array columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName, once


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array from left to right. Return null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean, or null if the array is null, is empty or contains a null."""
    return F.try_divide(array_sum(values), F.array_size(values))


def sorted_median(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    size = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def all_finite(values: ColumnOrName, above: float = -math.inf) -> Column:
    """Check whether every element is finite and greater than `above`."""
    in_range = (F.array_min(values) > above) & (F.array_max(values) < math.inf)
    # With no match, `array_contains` returns null if and only if the array contains a null.
    return in_range & F.isnotnull(F.array_contains(values, math.inf))


def is_non_constant(values: ColumnOrName) -> Column:
    """Check whether an array has multiple distinct values."""
    return F.array_min(values) < F.array_max(values)


def log_returns(prices: ColumnOrName) -> Column:
    """Compute natural log returns between consecutive positive prices."""
    num_returns = F.greatest(F.array_size(prices) - 1, F.lit(0))
    return F.zip_with(
        F.slice(prices, 2, num_returns),
        F.slice(prices, 1, num_returns),
        lambda curr, prev: F.log(curr / prev),
    )


def mean_center(values: ColumnOrName) -> Column:
    """Subtract the array's mean from each element."""
    return once(
        array_mean(values), lambda mean: F.transform(values, lambda value: value - mean)
    )


def scale_to_norm(values: Column, target_norm: float) -> Column:
    """Scale an array to the given L2 norm. An all-zero array is unchanged."""

    def rescale(series: Column) -> Column:
        norm = F.sqrt(array_sum(F.transform(series, lambda value: value * value)))
        factor = F.zeroifnull(F.try_divide(F.lit(target_norm), norm))
        return once(
            factor, lambda scale: F.transform(series, lambda value: value * scale)
        )

    return once(values, rescale)
