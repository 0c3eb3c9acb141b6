"""Exactly-once ingestion of landed files into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.matching import build_time_range_filter, semi_join
from quotemill.plans.maintenance import QUOTE_KEY
from quotemill.plans.publish import publish_analytics
from quotemill.quality.validation import MIN_VALID_SHARE, validate_each_file
from quotemill.rankings.scoring import DEFAULT_SCORING, Scoring
from quotemill.sources import landing, scratch
from quotemill.sources.store import get_history_table, read_or_empty, replace_table
from quotemill.streaming.backlog import Backlog
from quotemill.streaming.runner import get_batch_limit_options, run_available_now

_FILE_LOG_SCHEMA = "source_file string, rows_before bigint, rows_after bigint, gate_passed boolean, batch string"


def file_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and validation results for every file processed by the job in `folder`."""
    return read_or_empty(spark, f"{folder}/file_log", _FILE_LOG_SCHEMA)


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    history_dir: str,
    analytics_dir: str,
    folder: str,
    *,
    files_per_batch: int | None = None,
    min_valid_share: float = MIN_VALID_SHARE,
    scoring: Scoring = DEFAULT_SCORING,
) -> None:
    """Append new quotes from unprocessed files to the history table, then refresh the analytics.

    Each file is cleaned and validated independently; files that fail are logged and skipped. Quotes
    are deduplicated by id and timestamp against the history table and earlier files. Pending files
    are ordered by name, regardless of modification time. A run with no new files does not read the
    history table.
    """
    backlog = Backlog(spark, folder)

    @scratch.scope()
    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, validation_results_df = validate_each_file(batch_df, min_valid_share)
        replace_table(validation_results_df, f"{folder}/file_log/batch={batch_id}")
        backlog.stage(valid_df, batch_id)

    landed_files_df = landing.list_completed_files(spark, landing_dir)
    stream_df = landing.stream_landed(
        spark, landing_dir, **get_batch_limit_options(spark, files_per_batch)
    )
    run_available_now(
        spark, folder, {"files": stream_df.writeStream.foreachBatch(stage_batch)}
    )
    if not backlog.waiting():
        return

    for valid_df in backlog.in_order("source_file"):
        first_file_per_key_df = valid_df.groupBy(*QUOTE_KEY).agg(
            F.min("source_file").alias("source_file")
        )
        first_seen_df = semi_join(
            valid_df, first_file_per_key_df, first_file_per_key_df.columns
        ).drop("source_file")
        get_history_table(spark, history_dir).append_new(
            first_seen_df,
            QUOTE_KEY,
            build_time_range_filter(valid_df, "last_updated"),
            shared_keys=True,
        )
    _log_empty_files(spark, folder, landed_files_df)
    publish_analytics(spark, history_dir, analytics_dir, scoring=scoring)
    backlog.settle()


def _log_empty_files(spark: SparkSession, folder: str, taken: DataFrame) -> None:
    """Log empty files with zero row counts and a failed validation result.

    Files with no records never appear in a micro-batch, so any file in `taken` that is still
    missing from the file log was empty.
    """
    empty_files_df = taken.join(file_log(spark, folder), "source_file", "anti")
    if not empty_files_df.isEmpty():
        zero_count = F.lit(0).cast("bigint")
        validation_columns = {
            "rows_before": zero_count,
            "rows_after": zero_count,
            "gate_passed": F.lit(False),
        }
        empty_files_df.withColumns(validation_columns).write.parquet(
            f"{folder}/file_log/batch=none", "append"
        )
