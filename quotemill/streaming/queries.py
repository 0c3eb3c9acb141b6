"""Streaming job entry points. Each processes all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import scratch, tables
from quotemill.sources.sandbox import Sandbox
from quotemill.streaming import aggregates, alerts, freshness, ingest, records
from quotemill.streaming.runner import get_batch_limit_options


def _stream_with_batch_limit(
    spark: SparkSession, data_dir: str, table: str = "market_snapshots"
) -> DataFrame:
    return tables.stream_table(spark, data_dir, table, **get_batch_limit_options(spark))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed file exactly once and return the updated history."""
    sandbox = Sandbox.of(spark, data_dir)
    history_table = sandbox.restore_history()
    ingest.ingest_new_files(
        spark,
        sandbox.restore_landing(),
        history_table.path,
        sandbox.path("analytics"),
        sandbox.path("ingest"),
    )
    return history_table.read()


def stream_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid quotes and quarantine invalid records."""
    folder = scratch.allocate_temp_path(spark, "quotes")
    return records.store_valid_quotes(_stream_with_batch_limit(spark, data_dir), folder)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage and total market cap, including late-arriving records."""
    folder = scratch.allocate_temp_path(spark, "totals")
    return records.keep_daily_totals(_stream_with_batch_limit(spark, data_dir), folder)


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly open, high, low and close prices per asset, by event time."""
    folder = scratch.allocate_temp_path(spark, "candles")
    return aggregates.keep_hourly_candles(
        _stream_with_batch_limit(spark, data_dir), folder
    )


def stream_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each asset's provider updates into sessions of continuous activity."""
    folder = scratch.allocate_temp_path(spark, "sessions")
    return aggregates.keep_update_sessions(
        _stream_with_batch_limit(spark, data_dir), folder
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite leaderboard over the history and incoming records."""
    history = tables.history(spark, data_dir)
    folder = scratch.allocate_temp_path(spark, "leaderboard")
    return aggregates.keep_leaderboard(
        _stream_with_batch_limit(spark, data_dir), history, folder
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price change of 10% or more from an asset's previous quote."""
    folder = scratch.allocate_temp_path(spark, "alerts")
    return alerts.raise_price_alerts(_stream_with_batch_limit(spark, data_dir), folder)


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming quotes that fall outside their asset's historical price range."""
    history = tables.history(spark, data_dir)
    folder = scratch.allocate_temp_path(spark, "breakouts")
    return alerts.flag_range_breakouts(
        _stream_with_batch_limit(spark, data_dir), history, folder
    )


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness metrics for each fetch, based on record age at request time."""
    fetch_log_df = _stream_with_batch_limit(spark, data_dir, "fetch_log")
    folder = scratch.allocate_temp_path(spark, "freshness")
    return freshness.keep_feed_freshness(
        fetch_log_df, _stream_with_batch_limit(spark, data_dir), folder
    )
