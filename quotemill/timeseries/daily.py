"""Analyses of each asset's daily closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.series import sorted_median
from quotemill.timeseries.closes import (
    asset_day_window,
    compute_daily_closes,
    previous_day_value,
)


def moving_average_signals(
    history: DataFrame,
    short_days: int = 7,
    long_days: int = 28,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute short and long moving averages of daily closes, the trend and a trend change flag.

    An average is null unless at least half the days in its window have a close. The trend is flat
    when the short average is within a relative `tolerance` of the long one.
    """

    def moving_average(days: int) -> Column:
        window = asset_day_window().rangeBetween(1 - days, 0)
        return F.when(
            F.count("*").over(window) >= days / 2, F.avg("close_price").over(window)
        )

    short_avg = F.col("short_avg")
    long_avg = F.col("long_avg")
    trend = (
        F.when(short_avg > long_avg * (1 + tolerance), "up")
        .when(short_avg < long_avg * (1 - tolerance), "down")
        .when(short_avg.isNotNull() & long_avg.isNotNull(), "flat")
    )
    trend_changed = F.coalesce(
        F.col("trend") != F.lag("trend").over(asset_day_window()), F.lit(False)
    )
    return (
        compute_daily_closes(history)
        .withColumns(
            {
                "short_avg": moving_average(short_days),
                "long_avg": moving_average(long_days),
            }
        )
        .withColumn("trend", trend)
        .withColumn("trend_changed", trend_changed)
    )


def compute_risk_profile(history: DataFrame) -> DataFrame:
    """Compute each asset's daily volatility, worst daily return and maximum drawdown."""
    close = F.col("close_price")
    daily_metrics_df = compute_daily_closes(history).withColumns(
        {
            "log_return": F.log(close / previous_day_value("close_price")),
            "drawdown": 1 - close / F.max(close).over(asset_day_window()),
        }
    )
    trough_sort_key = F.struct(F.negative("drawdown"), "updated_date")
    return daily_metrics_df.groupBy("id").agg(
        F.count("log_return").alias("return_count"),
        F.stddev_samp("log_return").alias("volatility"),
        F.min("log_return").alias("worst_return"),
        F.max("drawdown").alias("max_drawdown"),
        F.min_by("updated_date", trough_sort_key).alias("trough_date"),
    )


def volume_spikes(
    history: DataFrame,
    lookback_days: int = 14,
    min_closes: int = 7,
    factor: float = 5.0,
) -> DataFrame:
    """Return closes with at least `factor` times the median volume of the prior `lookback_days`."""
    prior_volumes = F.sort_array(
        F.collect_list("total_volume").over(
            asset_day_window().rangeBetween(-lookback_days, -1)
        )
    )
    volume = F.col("total_volume")
    median_volume = F.col("usual_volume")
    return (
        compute_daily_closes(history, "market_cap", "total_volume")
        .withColumn("earlier", prior_volumes)
        .withColumn("usual_volume", sorted_median("earlier"))
        .filter(
            (F.array_size("earlier") >= min_closes)
            & (median_volume > 0)
            & (volume >= median_volume * factor)
        )
        .select(
            "id",
            "updated_date",
            volume,
            median_volume,
            (volume / median_volume).alias("spike_factor"),
        )
    )


def find_constant_price_runs(history: DataFrame, min_closes: int = 3) -> DataFrame:
    """Find runs of consecutive closes at exactly the same price. Missing days do not end a run."""
    price_changed = F.col("close_price") != F.lag("close_price").over(
        asset_day_window()
    )
    closes_df = (
        compute_daily_closes(history)
        .withColumns(
            {
                "moved": price_changed,
                "is_last": F.isnull(F.lead("updated_date").over(asset_day_window())),
            }
        )
        .withColumn("spell", F.count_if("moved").over(asset_day_window()))
    )
    runs_df = closes_df.groupBy("id", "spell").agg(
        F.min("updated_date").alias("spell_start"),
        F.max("updated_date").alias("spell_end"),
        F.count("*").alias("close_count"),
        F.max("close_price").alias("price"),
        F.bool_or("is_last").alias("is_ongoing"),
    )
    return runs_df.filter(F.col("close_count") >= min_closes).drop("spell")


def find_top_movers(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` gainers and losers for each date, breaking ties by ID."""
    daily_return = F.col("daily_return")
    returns_df = (
        compute_daily_closes(history)
        .withColumn("previous_close", previous_day_value("close_price"))
        .withColumn("daily_return", F.col("close_price") / F.col("previous_close") - 1)
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives a whole date.
    rank_window = Window.partitionBy("updated_date", "side").orderBy(
        F.abs(daily_return).desc(), "id"
    )
    ranked_df = returns_df.withColumn("list_position", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("list_position") <= k).select(
        "updated_date",
        "side",
        "list_position",
        "id",
        "previous_close",
        "close_price",
        daily_return,
    )
