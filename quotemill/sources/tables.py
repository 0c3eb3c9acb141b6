"""Readers for the four input tables in a data folder, using explicit schemas.

Each table is stored at `<data_dir>/<name>.parquet`, which may be a single file or a folder.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schema
from quotemill.sources.landing import NO_AGE_LIMIT_OPTIONS

SCHEMAS = {
    "market_snapshots": schema.SNAPSHOTS,
    "market_history": schema.HISTORY,
    "landed_files": schema.LANDED_FILES,
    "fetch_log": schema.FETCH_LOG,
}

PRICE_VIEW = "asset_prices"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Stream an input table, passing `options` (e.g. `maxBytesPerTrigger`) to the reader."""
    # A file stream requires a folder or a glob, and only a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    options = {**NO_AGE_LIMIT_OPTIONS, **options}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot records, each with its source file path."""
    return read_table(spark, data_dir, "market_snapshots")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated observations written by earlier runs."""
    return read_table(spark, data_dir, "market_history")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder archive, which holds each file's name and contents."""
    return read_table(spark, data_dir, "landed_files")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of requests made to fetch the raw records."""
    return read_table(spark, data_dir, "fetch_log")


def create_price_view(history_df: DataFrame, name: str = PRICE_VIEW) -> DataFrame:
    """Register the main history columns as a temporary view and return its DataFrame."""
    prices_df = history_df.select(
        "name", "current_price", "market_cap", "total_volume", "updated_date"
    )
    prices_df.createOrReplaceTempView(name)
    return prices_df
