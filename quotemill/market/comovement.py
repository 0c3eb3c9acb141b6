"""Market betas and pairwise correlations of asset returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import correlation, has_multiple_values
from quotemill.functions.series import log_returns
from quotemill.functions.times import epoch_day, epoch_hour
from quotemill.operators.ranking import exact_medians
from quotemill.operators.similarity import find_correlated_pairs
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import (
    compute_daily_returns,
    filter_priced_observations,
)
from quotemill.timeseries.sparklines import WEEK_HOURS, latest_full_week


def market_betas(history: DataFrame, min_returns: int = 10) -> DataFrame:
    """Regress each asset's daily returns on the median return of all assets."""
    returns = materialize(compute_daily_returns(history))
    market_returns = exact_medians(
        returns, "log_return", "market_return", within=["updated_date"]
    )
    regression_cols = ("log_return", "market_return")
    # Market returns are safe to broadcast: one small row per calendar date.
    return (
        returns.join(F.broadcast(market_returns), "updated_date")
        .groupBy("id")
        .agg(
            F.count("*").alias("return_count"),
            F.when(
                has_multiple_values("market_return"), F.regr_slope(*regression_cols)
            ).alias("beta"),
            F.when(
                has_multiple_values("market_return"), F.regr_intercept(*regression_cols)
            ).alias("alpha"),
            F.pow(correlation(*regression_cols), 2).alias("r_squared"),
        )
        .filter(F.col("return_count") >= min_returns)
    )


def top_correlations(history: DataFrame, k: int = 100, min_days: int = 10) -> DataFrame:
    """Correlate the daily returns of the top `k` assets by mean market cap, one row per pair.

    Assets are selected before the self-join, so the pair count depends on `k`, not on market size.
    """
    top_assets = (
        filter_priced_observations(history)
        .filter(F.isnotnull("updated_date"))
        .groupBy("id")
        .agg(F.avg("market_cap").alias("size"))
        .orderBy(F.desc("size"), "id")
        .limit(k)
    )
    returns = compute_daily_returns(history.join(F.broadcast(top_assets), "id", "semi"))
    pairs = returns.toDF("id_a", "day", "a").join(
        returns.toDF("id_b", "day", "b"), "day"
    )
    return (
        pairs.filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("common_days"),
            correlation("a", "b").alias("correlation"),
        )
        .filter(F.col("common_days") >= min_days)
    )


def aligned_hourly_returns(records: DataFrame, hours: int = 120) -> DataFrame:
    """Compute each current asset's hourly `returns` for the `hours` up to the last UTC midnight."""
    if not 1 < hours <= WEEK_HOURS - 24:
        raise ValueError(
            f"a sparkline holds 2 to {WEEK_HOURS - 24} returns before any midnight"
        )
    sparklines = materialize(latest_full_week(records, above=0.0))
    midnight_hour = (
        sparklines.agg(epoch_day(F.max("last_updated")) * 24).first()[0] or 0
    )
    hours_since_midnight = (epoch_hour("last_updated") - midnight_hour).cast("int")
    prices = F.slice("prices", WEEK_HOURS - hours - hours_since_midnight, hours + 1)
    return sparklines.filter(hours_since_midnight >= 0).select(
        "id", log_returns(prices).alias("returns")
    )


def find_mirror_pairs(
    records: DataFrame, threshold: float = 0.98, hours: int = 120
) -> DataFrame:
    """Find all asset pairs whose hourly returns have a correlation of at least `threshold`."""
    return find_correlated_pairs(
        aligned_hourly_returns(records, hours), "id", "returns", threshold
    )
