"""Resample irregular observations into quotes, daily closes and daily returns.

An asset has at most one close per calendar day, regardless of polling frequency. The daily analyses
rely on this to bound each asset's window partition by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite_positive
from quotemill.functions.times import date_range
from quotemill.operators.groups import max_row_per_key


def filter_priced_observations(history: DataFrame) -> DataFrame:
    """Return the observations with an asset ID, a timestamp and a finite, positive price."""
    non_null_df = history.filter("id IS NOT NULL AND last_updated IS NOT NULL")
    return non_null_df.filter(is_finite_positive("current_price"))


def quotes(history: DataFrame) -> DataFrame:
    """Return one `price` per asset and timestamp, keeping the highest if the provider revised it."""
    return (
        filter_priced_observations(history)
        .groupBy("id", "last_updated")
        .agg(F.max("current_price").alias("price"))
    )


def compute_daily_closes(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each asset's last price per date as `close_price`, with `extra_cols` from that row.

    Timestamp ties are broken by the highest price, then by `extra_cols` in order.
    """
    dated_df = filter_priced_observations(history).filter(F.isnotnull("updated_date"))
    order_cols = ["last_updated", "current_price", *extra_cols]
    closes_df = max_row_per_key(dated_df, ["id", "updated_date"], order_cols)
    return closes_df.drop("last_updated").withColumnRenamed(
        "current_price", "close_price"
    )


def collect_observed_days(history: DataFrame) -> list[int]:
    """Return the sorted distinct observation dates as days since the Unix epoch."""
    days_df = history.select(F.unix_date("updated_date")).dropna().distinct()
    return sorted(row[0] for row in days_df.collect())


def asset_day_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by date, with range frames in calendar days."""
    return Window.partitionBy("id").orderBy(F.unix_date("updated_date"))


def previous_day_value(column: str) -> Column:
    """Return the asset's `column` value on the previous calendar day, or null if that day is missing."""
    is_consecutive = (
        F.datediff("updated_date", F.lag("updated_date").over(asset_day_window())) == 1
    )
    return F.when(is_consecutive, F.lag(column).over(asset_day_window()))


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Compute each asset's `log_return` between closes on consecutive calendar days."""
    log_return = F.log(F.col("close_price") / previous_day_value("close_price"))
    returns_df = compute_daily_closes(history).select(
        "id", "updated_date", log_return.alias("log_return")
    )
    return returns_df.filter(F.isnotnull("log_return"))


def forward_fill_closes(history: DataFrame) -> DataFrame:
    """Return a close for every date from an asset's first to its last, forward-filling gaps."""
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("updated_date").over(asset_day_window()), 1), "updated_date"
    )
    return (
        compute_daily_closes(history, "market_cap")
        .withColumn("held_until", fill_end_date)
        .withColumn("close_date", F.explode(date_range("updated_date", "held_until")))
        .withColumn("days_stale", F.datediff("close_date", "updated_date"))
        .select("id", "close_date", "close_price", "market_cap", "days_stale")
    )
