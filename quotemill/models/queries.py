"""Query entry points that fit the models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import factors, forecasts, manipulation
from quotemill.sources import tables


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three common factors that best explain daily returns across all assets."""
    return factors.market_factors(tables.history(spark, data_dir))


def coverage_adjusted_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average market caps that are comparable across assets observed on different days."""
    return factors.coverage_adjusted_caps(tables.history(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead volume forecasts and actuals for the last two weeks."""
    return forecasts.forecast_volume(tables.history(spark, data_dir))


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's feed dropout risk as of two weeks ago, with the actual outcome."""
    return forecasts.predict_dropout_risk(tables.history(spark, data_dir))


def manipulation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw record for signs of fake volume or price manipulation."""
    records = tables.read_snapshots(spark, data_dir)
    return manipulation.score_records(records, tables.history(spark, data_dir))
