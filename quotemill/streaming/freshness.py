"""Measure feed freshness by matching the fetch log to the records each fetch returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR_SECONDS, fetch_date, parse_instant
from quotemill.operators.running import RunningAggregate, with_running_aggregates
from quotemill.operators.skew import find_hot_keys
from quotemill.sources import scratch
from quotemill.sources.store import DatedTable
from quotemill.streaming.runner import run_available_now

_FRESHNESS_SCHEMA = (
    "fetch_id bigint, feed string, record_count bigint, undated_count bigint, stale_count bigint, "
    "max_lag_seconds double, fetch_date date"
)
_ARRIVAL_SCHEMA = (
    "source_file string, fetch_id bigint, feed string, at timestamp, count bigint, "
    "batch_id bigint, fetch_date date"
)


def keep_feed_freshness(
    log: DataFrame, records: DataFrame, folder: str, stale_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Maintain per-fetch freshness metrics in `<folder>/freshness` and return that table.

    A log entry may arrive any time before or after its records, so a stream-stream join would need
    unbounded state. Instead, both streams are aggregated into a table partitioned by the date in
    the source file name, and each batch recomputes only the affected partitions.
    """
    spark = records.sparkSession
    requests_df = log.filter(F.isnotnull("source_file")).select(
        "source_file", "fetch_id", "feed", F.col("requested_at").alias("at")
    )
    updates_df = records.select(
        "source_file", parse_instant("last_updated").alias("at")
    )
    events_df = requests_df.unionByName(updates_df, allowMissingColumns=True)
    arrivals_table = DatedTable(
        spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, "fetch_date"
    )
    freshness_table = DatedTable(
        spark, f"{folder}/freshness", _FRESHNESS_SCHEMA, "fetch_date"
    )

    @scratch.scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_lit = F.lit(batch_id).cast("bigint")
        metadata_cols = {
            "batch_id": batch_id_lit,
            "fetch_date": fetch_date("source_file"),
        }
        counts_df = scratch.materialize(
            batch_df.groupBy(*events_df.columns).count().withColumns(metadata_cols)
        )
        partition_filter = arrivals_table.on_dates(arrivals_table.dates_of(counts_df))
        arrivals_table.append_new(
            counts_df,
            events_df.columns,
            partition_filter & (F.col("batch_id") == batch_id),
        )
        freshness_table.replace_dates(
            _compute_fetch_freshness(
                arrivals_table.read().filter(partition_filter), stale_seconds
            )
        )

    run_available_now(
        spark, folder, {"freshness": events_df.writeStream.foreachBatch(process_batch)}
    )
    return freshness_table.read().drop("fetch_date")


def _compute_fetch_freshness(arrivals_df: DataFrame, stale_seconds: int) -> DataFrame:
    """Compute freshness metrics per fetch without a many-to-many join of fetches and records.

    Each fetch is ordered among its file's records by its staleness cutoff, so the number of stale
    records is the running count at that row.
    """
    updates_df = arrivals_df.filter(F.isnull("fetch_id")).select(
        "source_file", "at", "count"
    )
    file_stats_df = updates_df.groupBy("source_file").agg(
        F.sum("count").alias("record_count"),
        F.sum(F.when(F.isnull("at"), F.col("count")).otherwise(0)).alias(
            "undated_count"
        ),
        F.min(F.unix_micros("at")).alias("oldest"),
    )
    fetch_cols = ["fetch_id", "feed", "fetch_date"]
    cutoffs_df = (
        arrivals_df.filter(F.isnotnull("fetch_id"))
        .select("source_file", *fetch_cols, F.unix_micros("at").alias("requested"))
        .distinct()
        .withColumn(
            "at", F.timestamp_micros(F.col("requested") - stale_seconds * 1_000_000)
        )
    )
    running_counts_df = with_running_aggregates(
        cutoffs_df.unionByName(updates_df.dropna(), allowMissingColumns=True),
        "source_file",
        "at",
        {"stale_count": RunningAggregate("sum", "count")},
        hot=find_hot_keys(arrivals_df, "source_file"),
        ties=["count"],
        # Use small time buckets: most records in a file fall within the same few minutes.
        seconds=1,
    )
    max_lag = ((F.col("requested") - F.col("oldest")) / 1_000_000).alias(
        "max_lag_seconds"
    )
    return (
        running_counts_df.filter(F.isnotnull("fetch_id"))
        .join(scratch.materialize(file_stats_df), "source_file")
        .select(*fetch_cols, "record_count", "undated_count", "stale_count", max_lag)
    )
