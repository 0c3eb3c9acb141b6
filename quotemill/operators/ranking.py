"""Exact ranks, cumulative counts and medians for groups of any size.

An ordered window sorts each group in a single task. These operators check group sizes first and
use a plain window if no group would cause a straggler. Otherwise, they split the groups into slices
that are sorted in parallel. Ordering follows Spark, with NaN greatest; nulls always sort last.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.skew import groups_fit_in_task, can_sort_without_splitting
from quotemill.operators.slicing import (
    Slicing,
    with_row_id,
    count_slice_sizes,
    value_order,
)
from quotemill.sources.scratch import materialize


@dataclass(frozen=True)
class Rank:
    """Specification of a named SQL RANK over a numeric column. Ties share a rank and leave a gap."""

    name: str
    value: str
    descending: bool = True


@dataclass(frozen=True)
class Ranker:
    """Ranks a DataFrame using a strategy chosen from its group sizes."""

    rows: DataFrame
    within: tuple[str, ...]
    fits: bool

    @classmethod
    def of(cls, df: DataFrame, within: Sequence[str] = ()) -> "Ranker":
        """Eagerly materialize `df` and create a ranker, partitioned by `within` if given."""
        materialized = materialize(df)
        return cls(
            materialized,
            tuple(within),
            can_sort_without_splitting(materialized, within),
        )

    def then(self, derived_df: DataFrame) -> "Ranker":
        """Return a ranker for a derived DataFrame, in which no group may have grown."""
        return (
            replace(self, rows=derived_df)
            if self.fits
            else Ranker.of(derived_df, self.within)
        )

    def with_ranks(self, *ranks: Rank, ordered: bool = False) -> DataFrame:
        """Add a column for each rank. If `ordered`, sort by group and then by the last rank."""
        if self.fits:
            group_window = Window.partitionBy(*self.within)
            windows = {
                r.name: group_window.orderBy(value_order(r.value, r.descending))
                for r in ranks
            }
            ranked = self.rows.withColumns(
                {name: F.rank().over(w) for name, w in windows.items()}
            )
            sort_order = value_order(ranks[-1].value, ranks[-1].descending)
            return ranked.orderBy(*self.within, sort_order) if ordered else ranked

        ranked = indexed = with_row_id(self.rows)
        slicings = Slicing.of(
            indexed, *((rank.value, rank.descending) for rank in ranks)
        )
        sizes_per_slicing = (
            [None] * len(ranks) if self.within else count_slice_sizes(slicings)
        )
        for rank, slicing, sizes in zip(ranks, slicings, sizes_per_slicing):
            is_last = rank is ranks[-1]
            with_offsets = slicing.place(
                ranked, self.within, ordered=ordered and is_last, sizes=sizes
            )
            rank_expr = (F.col("_ahead") + 1).cast("int").alias(rank.name)
            ranked = with_offsets.select(*ranked.columns, rank_expr)
        return ranked.drop("_row")


def with_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    within: Sequence[str] = (),
    descending: bool = True,
    ordered: bool = False,
) -> DataFrame:
    """Add a single rank column. The input is materialized eagerly."""
    return Ranker.of(df, within).with_ranks(
        Rank(output_col, value_col, descending), ordered=ordered
    )


def cumulative_counts(
    df: DataFrame,
    value_col: str,
    *,
    within: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct value.

    `rows_equal` counts the rows with that value, `rows_ahead` counts the rows that sort before it,
    and `rows_total` is the group size.
    """
    histogram = materialize(
        df.groupBy(*within, value_col).agg(F.count("*").alias("rows_equal"))
    )
    if can_sort_without_splitting(histogram, within):
        running_window = Window.partitionBy(*within).orderBy(
            value_order(value_col, descending)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows_ahead = F.sum("rows_equal").over(running_window) - F.col("rows_equal")
        counts = histogram.select(
            "*", rows_ahead, F.sum("rows_equal").over(full_window)
        )
    else:
        indexed = with_row_id(histogram)
        (slicing,) = Slicing.of(indexed, (value_col, descending))
        counts = slicing.place(indexed, within, weight="rows_equal").drop("_row")
    return counts.toDF(*histogram.columns, "rows_ahead", "rows_total")


def exact_medians(
    df: DataFrame, value_col: str, output_col: str, *, within: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value. Scans the input twice."""
    non_null_df = df.filter(F.isnotnull(value_col))
    if groups_fit_in_task(non_null_df, within):
        return non_null_df.groupBy(*within).agg(F.median(value_col).alias(output_col))
    counts = cumulative_counts(non_null_df, value_col, within=within)
    middle_values = counts.filter(
        "rows_total BETWEEN 2 * rows_ahead AND 2 * (rows_ahead + rows_equal)"
    )
    return middle_values.groupBy(*within).agg(F.avg(value_col).alias(output_col))
