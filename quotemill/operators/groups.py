"""Deduplication by aggregation, which reduces large groups map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographically greatest tuple of `columns` per key. Nulls sort lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")


def dedup_ignoring(df: DataFrame, ignored_col: str, *extra_aggs: Column) -> DataFrame:
    """Deduplicate on all columns except `ignored_col`, keeping its maximum value.

    `extra_aggs` adds aggregates over each group of duplicates, such as a row count.
    """
    keys = [column for column in df.columns if column != ignored_col]
    return df.groupBy(*keys).agg(F.max(ignored_col).alias(ignored_col), *extra_aggs)
