"""Entry points for per-asset price series and signals over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import tables
from quotemill.timeseries import closes, daily, intraday


def daily_closes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing price per asset and day, forward-filling gaps."""
    return closes.forward_fill_closes(tables.history(spark, data_dir))


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly open, high, low and close prices per asset."""
    return intraday.weekly_candles(tables.history(spark, data_dir))


def trailing_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each quote's trailing 24-hour high, low and change from the stored quotes."""
    return intraday.compute_trailing_day_stats(tables.history(spark, data_dir))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily exponential moving average price, with a one-day half-life."""
    return intraday.smoothed_prices(tables.history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier price ticks that passed validation."""
    return intraday.price_outliers(tables.history(spark, data_dir))


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's 7-day and 28-day moving averages and trend changes."""
    return daily.moving_average_signals(tables.history(spark, data_dir))


def asset_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's volatility, worst daily return and maximum drawdown."""
    return daily.compute_risk_profile(tables.history(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an asset's volume is at least five times its trailing median."""
    return daily.volume_spikes(tables.history(spark, data_dir))


def frozen_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an asset receives updates but its closing price is unchanged."""
    return daily.find_constant_price_runs(tables.history(spark, data_dir))


def daily_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date."""
    return daily.find_top_movers(tables.history(spark, data_dir))
