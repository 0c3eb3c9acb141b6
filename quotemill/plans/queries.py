"""Queries that run each batch job on a sandbox copy of a data directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.skew import salted_join
from quotemill.operators.slicing import with_row_id
from quotemill.plans import ingest, maintenance, publish
from quotemill.plans.averages import RunningAverages
from quotemill.plans.latest_quotes import LatestQuotes
from quotemill.sources import reports, scratch, tables
from quotemill.sources.sandbox import Sandbox


def process_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append the latest landed file, then return the history table."""
    sandbox = Sandbox.of(spark, data_dir)
    history = sandbox.restore_history()
    report_dir = reports.get_report_folder(spark, "process_latest")
    ingest.process_latest(
        spark, sandbox.restore_landing(), history.path, report_dir=report_dir
    )
    return history.read()


def process_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from all landed files and return it."""
    sandbox = Sandbox.of(spark, data_dir)
    history = sandbox.empty_history()
    report_dir = reports.get_report_folder(spark, "process_backfill")
    ingest.process_backfill(
        spark, sandbox.restore_landing(), history.path, report_dir=report_dir
    )
    return history.read()


def publish_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six analytics tables from the history table and return their combined rows."""
    sandbox = Sandbox.of(spark, data_dir)
    publish.publish_analytics(
        spark, sandbox.restore_history().path, sandbox.path("analytics")
    )
    return publish.read_published(spark, sandbox.path("analytics"))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the published leaderboard."""
    sandbox = Sandbox.of(spark, data_dir)
    dirs = (
        sandbox.restore_landing(),
        sandbox.restore_history().path,
        sandbox.path("analytics"),
    )
    ingest.daily_run(
        spark, *dirs, report_dir=reports.get_report_folder(spark, "daily_run")
    )
    return spark.read.parquet(sandbox.path(f"analytics/{publish.LEADERBOARD}"))


def raw_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from all raw records and return the published leaderboard."""
    sandbox = Sandbox.of(spark, data_dir)
    records = tables.read_snapshots(spark, data_dir)
    dirs = sandbox.path("history"), sandbox.path("analytics")
    report_dir = reports.get_report_folder(spark, "raw_to_leaderboard")
    ingest.rebuild_leaderboard(records, *dirs, report_dir=report_dir)
    return spark.read.parquet(sandbox.path(f"analytics/{publish.LEADERBOARD}"))


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records into the history table and return every row with its `action`."""
    history = Sandbox.of(spark, data_dir).restore_history()
    changes = maintenance.upsert_history(
        tables.read_snapshots(spark, data_dir), history.path
    )
    value_cols = ["updated_date", "current_price", "market_cap", "total_volume"]
    # Null and resent keys cause skew. Salt on the file row index, as only it tells such rows apart.
    history_df = with_row_id(history.read())
    joined_df = salted_join(
        history_df, changes, maintenance.QUOTE_KEY, ["_row"], "left"
    )
    return joined_df.select(*maintenance.QUOTE_KEY, *value_cols, "action").fillna(
        {"action": "kept"}
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history table and return the rows removed and files remaining per date."""
    return maintenance.compact_history(
        spark, Sandbox.of(spark, data_dir).restore_history().path
    )


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest quote, initialized from history and upserted from raw records."""
    quotes = LatestQuotes(spark, scratch.allocate_temp_path(spark, "latest-quotes"))
    quotes.start_from(tables.history(spark, data_dir))
    quotes.apply(tables.read_snapshots(spark, data_dir))
    return quotes.read()


def incremental_average_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's averages, initialized from history and updated in daily batches."""
    averages = RunningAverages(spark, scratch.allocate_temp_path(spark, "averages"))
    averages.start_from(tables.history(spark, data_dir))
    averages.add_by_fetch_date(tables.read_snapshots(spark, data_dir))
    return averages.read()
