"""Time-ordered running aggregates per key, with support for heavily skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName
from quotemill.functions.times import HOUR_SECONDS, epoch_day

# Maps each kind to its window function and a combiner for in-bucket and carried-over results.
_AGGREGATE_FUNCTIONS = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)),
    "nearest": (lambda value: F.last(value, ignorenulls=True), F.coalesce),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the non-null values preceding a row, or following it if `later` is set.

    The current row is excluded. With no values, a sum is zero and the other kinds are null.
    A `daily` aggregate covers only the row's UTC day.
    """

    kind: Literal["max", "min", "sum", "nearest"]
    value: ColumnOrName
    later: bool = False
    daily: bool = False

    def over(
        self,
        value: ColumnOrName,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> Column:
        """Build the window expression. Aggregates with the same direction share a sort."""
        if self.daily:
            partition_cols = [*partition_cols, "_day"]
        else:
            order_cols = ["_day", *order_cols]
        direction = F.desc if self.later else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        agg_func, _ = _AGGREGATE_FUNCTIONS[self.kind]
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def total(self, timestamp_col: str) -> Column:
        """Build the partial aggregate of a whole group, to carry over to rows outside it."""
        if self.kind == "nearest":
            select_by = F.min_by if self.later else F.max_by
            return select_by(
                self.value, F.when(F.isnotnull(self.value), F.col(timestamp_col))
            )
        agg_func, _ = _AGGREGATE_FUNCTIONS[self.kind]
        return agg_func(self.value)


def with_running_aggregates(
    df: DataFrame,
    key_col: str,
    timestamp_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    hot: Sequence,
    ties: Sequence[str] = (),
    seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Add running aggregates over each key's rows in time order.

    A regular key uses one window partition. A `hot` key is split into time buckets of `seconds`,
    which must divide a day evenly. Buckets are scanned in parallel and combined with the partial
    aggregates of the preceding (or following) buckets. Keys and timestamps must be non-null, and
    `ties` lists the tiebreaker columns for rows that share both.
    """
    bucketed, partition_cols = df.withColumn("_day", epoch_day(timestamp_col)), [
        key_col
    ]
    if hot:
        is_hot, partition_cols = F.col(key_col).isin(hot), [key_col, "_stretch"]
        time_bucket = F.floor(F.unix_seconds(timestamp_col) / seconds)
        bucketed = bucketed.withColumn(
            "_stretch", F.when(is_hot, time_bucket).otherwise(0)
        )
        bucket_totals = (
            bucketed.filter(is_hot)
            .groupBy(*partition_cols, "_day")
            .agg(
                *(
                    aggregate.total(timestamp_col).alias(name)
                    for name, aggregate in aggregates.items()
                )
            )
        )
        carry_exprs = (
            aggregate.over(name, [key_col], ["_stretch"]).alias(f"_beyond_{name}")
            for name, aggregate in aggregates.items()
        )
        bucketed = bucketed.join(
            bucket_totals.select(*partition_cols, *carry_exprs), partition_cols, "left"
        )

    def build_column(name: str, aggregate: RunningAggregate) -> Column:
        _, combine = _AGGREGATE_FUNCTIONS[aggregate.kind]
        local = aggregate.over(aggregate.value, partition_cols, [timestamp_col, *ties])
        return combine(local, F.col(f"_beyond_{name}") if hot else F.lit(None)).alias(
            name
        )

    return bucketed.select(
        *df.columns, *(build_column(*item) for item in aggregates.items())
    )
