"""Range partitioning for ordered groups that are too large for one task.

The value range is split into slices of roughly equal row count. Each slice is sorted independently
and offset by the total weight of the preceding slices. The cut points are sample quantiles, but
they only affect load balancing: the result is exact for any choice of cut points.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from quotemill.functions.search import literal_array, with_count_at_most
from quotemill.session import shuffle_partitions

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 200

# Limits the cut points and slice weights, which are collected and embedded in the plan as literals.
_MAX_SLICES = 4_096


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a `_row` index to a Parquet scan. It distinguishes duplicates and is stable on retry."""
    return df.withColumn("_row", F.col("_metadata.row_index"))


def value_order(value_col: str, descending: bool) -> Column:
    """Return a sort expression with nulls last in either direction. Spark sorts NaN as greatest."""
    return F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)


@dataclass(frozen=True)
class Slicing:
    """A range partitioning of one column into slices.

    `starts` holds the lower bound of every slice except the first, and `parts` holds the number of
    salt buckets per slice.

    A value frequent enough to span several slices gets a dedicated slice. Its rows all tie and need
    not be co-located, so that slice is salted. NaN and null are always handled this way.
    """

    table: DataFrame
    value: str
    descending: bool
    starts: list[float]
    parts: list[int]

    @classmethod
    def of(cls, df: DataFrame, *sort_specs: tuple[str, bool]) -> list["Slicing"]:
        """Build a slicing for each (column, descending) pair from a single sample.

        `df` must have the `_row` column added by `with_row_id`.
        """
        num_slices = min(
            _SLICES_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_SLICES
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        sample = df.sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / max(df.count(), 1)), seed=0
        )
        quantiles = sample.approxQuantile(
            [name for name, _ in sort_specs], probabilities, 0.25 / num_slices
        )
        cuts_per_column = map(Counter, quantiles)
        return [
            cls._at(cuts, num_slices, df, *spec)
            for cuts, spec in zip(cuts_per_column, sort_specs)
        ]

    @classmethod
    def _at(
        cls,
        cuts: Counter,
        num_slices: int,
        df: DataFrame,
        value_col: str,
        descending: bool,
    ):
        parts_by_start = dict.fromkeys(cuts, 1)
        for cut, frequency in cuts.items():
            if frequency > 1 and _is_exact_as_double(
                cut, df.schema[value_col].dataType
            ):
                parts_by_start[cut] = frequency
                parts_by_start.setdefault(math.nextafter(cut, math.inf), 1)
        starts = sorted(parts_by_start)
        parts = [1, *(parts_by_start[start] for start in starts), num_slices]
        return cls(df, value_col, descending, [*starts, math.nan], parts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index in rank order (`_slice`) and its salt bucket (`_part`)."""
        df = with_count_at_most(df, "_slice", self.starts, self.value)
        slice_index, parts = F.col("_slice"), self.parts
        if self.descending:
            slice_index = len(self.starts) - slice_index
            parts = parts[::-1]
        num_parts = F.get(literal_array([*parts, self.parts[-1]], "int"), "_slice")
        return df.withColumn(
            "_slice", F.when(F.isnull(self.value), len(parts)).otherwise(slice_index)
        ).withColumn("_part", F.col("_row") % num_parts)

    def place(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        weight: str | None = None,
        ordered: bool = False,
        sizes: dict[int, int] | None = None,
    ) -> DataFrame:
        """Add the count of higher-ranked rows in the group (`_ahead`) and its size (`_total`).

        `df` must contain the same rows as `self.table`, optionally with extra columns. If `weight`
        is given, sums of that column replace row counts, and values must be distinct within a
        group. Without `group_keys`, `sizes` is computed with `count_slice_sizes` unless provided.
        """
        cell_keys = [*group_keys, "_slice", "_part"]
        sort_order = value_order(self.value, self.descending)
        size = (F.sum(weight) if weight else F.count("*")).alias("_size")
        base_df = self.assign(self.table)
        sliced_df = base_df if df is self.table else self.assign(df)
        window = Window.partitionBy(*cell_keys).orderBy(sort_order)
        if group_keys:
            # Prepend a header row with offsets to each window partition to avoid a join and sort.
            headers = _compute_cell_offsets(
                base_df.groupBy(*cell_keys).agg(size), group_keys
            )
            sliced_df = sliced_df.unionByName(headers, allowMissingColumns=True)
            window = window.orderBy(F.desc("_total"), sort_order)
            offset = F.first("_offset").over(window)
            total = F.first("_total").over(window)
            local_offset = F.rank().over(window) - 2
        else:
            offset, total = _constant_offsets(
                sizes or count_slice_sizes([self], weight)[0]
            )
            local_offset = F.rank().over(window) - 1
        if weight:
            local_offset = F.sum(weight).over(window) - F.col(weight)

        # Range partitioning lets the final sort reuse this shuffle. Pre-sorting by value alone uses
        # radix sort, which leaves little work for the window's slower sort.
        shuffled_df = (
            sliced_df.repartitionByRange(*cell_keys)
            if ordered
            else sliced_df.repartition(*cell_keys)
        )
        ranked_df = (
            (
                shuffled_df
                if group_keys
                else shuffled_df.sortWithinPartitions(sort_order)
            )
            .withColumns({"_ahead": offset + local_offset, "_total": total})
            .filter("_row IS NOT NULL")
        )
        ranked_df = ranked_df.orderBy(*cell_keys, sort_order) if ordered else ranked_df
        return ranked_df.select(*df.columns, "_ahead", "_total")


def count_slice_sizes(
    slicings: Sequence[Slicing], weight: str | None = None
) -> list[dict[int, int]]:
    """Return each slice's row count or total weight for several slicings of a table in one pass."""
    df = slicings[0].table
    slice_cols = [f"_slice_{i}" for i in range(len(slicings))]
    for slicing, slice_col in zip(slicings, slice_cols):
        df = slicing.assign(df).withColumnRenamed("_slice", slice_col)
    slices = df.select(F.posexplode(F.array(*slice_cols)), weight or F.lit(1)).toDF(
        "of", "at", "size"
    )
    sizes = [{} for _ in slicings]
    for slicing_index, slice_id, size in (
        slices.groupBy("of", "at").sum("size").collect()
    ):
        sizes[slicing_index][slice_id] = size
    return sizes


def _compute_cell_offsets(
    cell_sizes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each (group, slice, part) cell's `_offset` in its group and the group's `_total`."""
    window = Window.partitionBy(*group_keys).orderBy("_slice")
    preceding_frame = window.rangeBetween(Window.unboundedPreceding, -1)
    full_frame = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return cell_sizes.withColumns(
        {
            "_offset": F.zeroifnull(F.sum("_size").over(preceding_frame)),
            "_total": F.sum("_size").over(full_frame),
        }
    ).drop("_size")


def _constant_offsets(slice_sizes: dict[int, int]) -> tuple[Column, Column]:
    """Return offset and total expressions for one group, whose offsets are few enough to inline."""
    ordered_sizes = (
        slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    return F.get(literal_array(offsets, "bigint"), "_slice"), F.lit(offsets[-1]).cast(
        "bigint"
    )


def _is_exact_as_double(cut: float, data_type: DataType) -> bool:
    """Return whether all values that equal `cut` when cast to double also equal each other."""
    if isinstance(data_type, IntegralType):
        return abs(cut) < 2**53
    return isinstance(data_type, (DoubleType, FloatType))
