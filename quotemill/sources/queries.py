"""Scan and sink queries that run on sandbox copies of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.quality import prepare, validation
from quotemill.rankings.observations import get_latest_per_asset
from quotemill.schema import PROVIDER_RECORD
from quotemill.sources import landing, scratch, store, tables
from quotemill.sources.sandbox import Sandbox


def _flatten_with_file_name(records_df: DataFrame) -> DataFrame:
    renamed_df = records_df.withColumnRenamed("source_file", "file_name")
    return prepare.flatten(renamed_df.select("file_name", *PROVIDER_RECORD.names))


def json_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all landed files, tolerating malformed files and type mismatches."""
    return _flatten_with_file_name(
        landing.read_landed(spark, Sandbox.of(spark, data_dir).restore_landing())
    )


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the latest completed file."""
    return _flatten_with_file_name(
        landing.read_latest_file(spark, Sandbox.of(spark, data_dir).restore_landing())
    )


def parquet_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date-partitioned history table, deriving `updated_date` from partition paths."""
    return Sandbox.of(spark, data_dir).restore_history().read()


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid raw records to the history table and return its contents."""
    history_table = Sandbox.of(spark, data_dir).restore_history()
    with scratch.scope():
        history_table.append(
            validation.validate(tables.read_snapshots(spark, data_dir)).valid
        )
    return history_table.read()


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history table with all valid raw records and return its contents."""
    history_table = Sandbox.of(spark, data_dir).restore_history()
    with scratch.scope():
        history_table.replace(
            validation.validate(tables.read_snapshots(spark, data_dir)).valid
        )
    return history_table.read()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of asset IDs with the latest observation per asset and read it back."""
    history_df = tables.history(spark, data_dir)
    path = scratch.allocate_temp_path(spark, "assets")
    store.replace_table(history_df.select("id").distinct(), path)
    latest_df = get_latest_per_asset(history_df)
    store.replace_table(latest_df, path)
    return store.read_or_empty(spark, path, latest_df.schema)


def sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market turnover with a SQL query on the `asset_prices` view."""
    tables.create_price_view(tables.history(spark, data_dir))
    return spark.sql(f"""
        WITH days AS (
            SELECT updated_date, sum(total_volume) AS total_volume, sum(market_cap) AS market_cap
            FROM {tables.PRICE_VIEW}
            GROUP BY updated_date
        )
        SELECT *, try_divide(total_volume, market_cap) AS turnover FROM days
    """)
