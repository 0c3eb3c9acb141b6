"""Utilities for detecting and mitigating data skew."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.session import max_group_rows, shuffle_partitions

_HOT_KEYS_PER_TASK = 2
_SALTS_PER_TASK = 4
_SMALLEST_SHARE = 100


def groups_fit_in_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group (the whole DataFrame if `keys` is empty) fits in one task."""
    return _find_oversized_groups(df, keys).isEmpty()


def can_sort_without_splitting(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group fits in one task or is too small a share to be worth splitting."""
    spark = df.sparkSession
    max_size, total_rows = (
        df.groupBy(*keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    target_size = (total_rows or 0) / (_HOT_KEYS_PER_TASK * shuffle_partitions(spark))
    return (max_size or 0) <= max(max_group_rows(spark), target_size)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys that have too many rows for one task.

    The result is limited to the largest few keys per shuffle partition. Any other key is either
    small or holds at most half of an average partition's rows, so splitting it would not help.
    """
    oversized_df = _find_oversized_groups(df.filter(F.isnotnull(key)), [key]).orderBy(
        F.desc("_rows")
    )
    max_hot_keys = _HOT_KEYS_PER_TASK * shuffle_partitions(df.sparkSession)
    return [row[key] for row in oversized_df.take(max_hot_keys)]


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return group_sizes.filter(f"_rows > {max_group_rows(df.sparkSession)}")


def with_group_min(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, salt_by: str
) -> DataFrame:
    """Add each group's minimum of `value_col` without shuffling the whole group to one task.

    Groups are salted on `salt_by`, which should have high cardinality. Keys must not be null.
    """
    num_buckets = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_buckets))
    min_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(min_df, [*keys, "_salt"]).select(*df.columns, output_col)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to balance the load across tasks.

    See `salt_hot_keys` for the arguments.
    """
    left, right = salt_hot_keys(left, right, keys, salt_by, loads)
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    loads: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` join key to both sides of a join to split the hot keys of `left`.

    A hot key's rows in `left` are bucketed by a hash of the `salt_by` columns, and its rows in
    `right` are replicated to every bucket. `loads` optionally provides a precomputed `count` of
    joined rows per key; otherwise the rows of `left` are counted.
    """
    if loads is None:
        loads = left.groupBy(*keys).count()
        total_df = left.select(F.count("*"))
    else:
        total_df = loads.select(F.sum("count"))
    num_buckets = _salt_bucket_count(loads, total_df.scalar(), F.xxhash64(*keys))
    return (
        left.withColumn("_salt", F.pmod(F.hash(*salt_by), num_buckets)),
        right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _salt_bucket_count(
    loads: DataFrame, total_rows: Column, key_hash: Column
) -> Column:
    """Return the number of salt buckets for each key, always a power of two.

    Only keys above the target bucket size are collected, which is at most two per task.
    """
    max_hot_keys = _HOT_KEYS_PER_TASK * shuffle_partitions(loads.sparkSession)
    skew_ratio = F.col("count") / F.greatest(
        total_rows / max_hot_keys, F.lit(_SMALLEST_SHARE)
    )
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, exponent in (
        loads.filter(skew_ratio > 1)
        .select(key_hash, F.ceil(F.log2(skew_ratio)))
        .collect()
    ):
        hashes_by_bucket_count[2**exponent].append(hash_value)
    num_buckets = F.lit(1)
    for count, hashes in hashes_by_bucket_count.items():
        num_buckets = F.when(key_hash.isin(hashes), count).otherwise(num_buckets)
    return num_buckets
