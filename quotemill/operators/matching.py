"""Null-safe joins and time range filters for matching new rows against a much larger table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import DAY_SECONDS, epoch_day

_MAX_TIME_RANGES = 16


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with a matching join key in `right`, using null-safe equality."""
    return _filter_by_key(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no matching join key in `right`, using null-safe equality."""
    return _filter_by_key(left, right, keys, "left_anti")


def _filter_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right = right.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    return left.join(right, [F.equal_null(key, f"_other_{key}") for key in keys], how)


def build_time_range_filter(df: DataFrame, timestamp_col: str) -> Column:
    """Build a predicate that matches a superset of the `timestamp_col` values in `df`.

    The predicate is a short list of ranges, so a Parquet scan can skip row groups outside them.
    Very late-arriving rows get their own range instead of widening one to span the whole history.
    """
    distinct_days = {
        row[0] for row in df.select(epoch_day(timestamp_col)).distinct().collect()
    }
    timestamp = F.col(timestamp_col)
    predicates = [
        (timestamp >= _midnight(start_day)) & (timestamp < _midnight(end_day + 1))
        for start_day, end_day in _merge_day_ranges(sorted(distinct_days - {None}))
    ]
    return reduce(
        operator.or_,
        predicates,
        timestamp.isNull() if None in distinct_days else F.lit(False),
    )


def _midnight(day: int) -> Column:
    return F.timestamp_seconds(F.lit(day * DAY_SECONDS))


def _merge_day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Merge sorted days into at most `_MAX_TIME_RANGES` ranges, splitting at the widest gaps."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    bounds = sorted(
        [*days[:1], *(day for gap in widest_gaps for day in gap), *days[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))
