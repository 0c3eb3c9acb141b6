"""User-facing job reports, stored as Parquet tables partitioned by run."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import files, scratch


def get_report_folder(spark: SparkSession, query_name: str) -> str:
    """Return a built-in query's report folder: `<shared root>/quotemill-reports/<query_name>`."""
    return (
        f"{scratch.get_shared_root(spark).rstrip('/')}/quotemill-reports/{query_name}"
    )


def write(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to `<folder>/<name>/run=<UTC time>` and return the stored tables by name."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
    stored_tables = {}
    for name, df in tables.items():
        path = f"{folder}/{name}/run={run_id}"
        df.write.parquet(path)
        stored_tables[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_tables


def latest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest run partition of the named report."""
    run_partitions = files.list_names(spark, f"{folder}/{name}")
    if not run_partitions:
        raise FileNotFoundError(f"no {name} report in {folder}")
    return spark.read.parquet(f"{folder}/{name}/{run_partitions[-1]}")
