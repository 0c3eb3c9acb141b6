"""In-place table maintenance jobs. Each is safe to interrupt at any point and rerun."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import parse_fetch_time
from quotemill.operators.groups import max_row_per_key
from quotemill.operators.matching import build_time_range_filter
from quotemill.quality import prepare, rules
from quotemill.schema import HISTORY
from quotemill.sources.scratch import materialize
from quotemill.sources.store import get_history_table

QUOTE_KEY = ["id", "last_updated"]

# Deduplication keeps the record with the greatest values in these columns, compared in order.
_PRECEDENCE = ["fetched", "current_price", "market_cap", "total_volume", "updated_date"]

# Compaction threshold: a date partition may have one file per this many rows, plus one extra file.
_ROWS_PER_FILE = 100_000


def upsert_history(records: DataFrame, history_dir: str) -> DataFrame:
    """Upsert raw records into the history table, replacing existing quotes with the same key.

    Only date partitions that gain or lose rows are rewritten. Returns the key of each upserted
    quote with its `action`, either `inserted` or `replaced`.
    """
    history = get_history_table(records.sparkSession, history_dir)
    incoming_df = (
        prepare.derive_date(records)
        .transform(rules.keyed_quotes)
        .transform(prepare.summarise_sparkline)
        .transform(prepare.cast_times, ["ath_date", "atl_date"])
        .withColumn("fetched", parse_fetch_time("source_file"))
    )
    tiebreak_cols = [
        name for name in HISTORY.names if name not in (*QUOTE_KEY, *_PRECEDENCE)
    ]
    deduped_df = max_row_per_key(incoming_df, QUOTE_KEY, [*_PRECEDENCE, *tiebreak_cols])
    deduped_df = materialize(prepare.history_columns(deduped_df))
    incoming_keys = deduped_df.select(*QUOTE_KEY)

    existing_df = history.read_for_update()
    matched_df = materialize(
        existing_df.filter(build_time_range_filter(deduped_df, "last_updated"))
        .select(*QUOTE_KEY, "updated_date")
        .distinct()
        .join(incoming_keys, QUOTE_KEY, "semi")
    )
    incoming_dates = history.dates_of(deduped_df)
    matched_dates = history.dates_of(matched_df)
    unchanged_df = existing_df.filter(
        history.on_dates(incoming_dates | matched_dates)
    ).join(incoming_keys, QUOTE_KEY, "anti")
    history.rewrite_dates(
        deduped_df.unionByName(unchanged_df), vacated=matched_dates - incoming_dates
    )

    replaced_df = matched_df.select(
        *QUOTE_KEY, F.lit("replaced").alias("action")
    ).distinct()
    return materialize(
        incoming_keys.join(replaced_df, QUOTE_KEY, "left").fillna(
            {"action": "inserted"}
        )
    )


def compact_history(
    spark: SparkSession, history_dir: str, *, dates: Sequence[date | None] | None = None
) -> DataFrame:
    """Drop exact duplicates and compact small files in the history table, or only in `dates`.

    Partitions that are already compact are skipped. Returns each date's row counts before and
    after compaction, and its resulting file count.
    """
    history = get_history_table(spark, history_dir)
    date_filter = (
        F.lit(True)
        if dates is None
        else history.on_dates({day and str(day) for day in dates})
    )
    existing_df = history.read_for_update().filter(date_filter)
    # Distinct hashes imply distinct rows, and a hash collision only causes an unnecessary rewrite.
    hash_count = F.count_distinct(F.xxhash64(*HISTORY.names)).alias("hashes")
    stats_before = materialize(_partition_stats(existing_df, hash_count))
    needs_compaction = (F.col("hashes") < F.col("rows")) | (
        (F.col("files") - 1) * _ROWS_PER_FILE > F.col("rows")
    )
    if dates_to_compact := history.dates_of(stats_before.filter(needs_compaction)):
        history.rewrite_dates(
            existing_df.filter(history.on_dates(dates_to_compact)).distinct()
        )

    stats_after = _partition_stats(history.read().filter(date_filter)).toDF(
        "date", "rows_after", "files_after"
    )
    report = stats_before.join(
        stats_after, F.equal_null("updated_date", "date")
    ).select(
        "updated_date",
        F.col("rows").alias("rows_before"),
        "rows_after",
        (F.col("rows") - F.col("rows_after")).alias("rows_removed"),
        "files_after",
    )
    return materialize(report)


def _partition_stats(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the `rows` and `files` counts, plus any `extra_aggs`, for each date partition."""
    is_first_in_file = F.col("_metadata.row_index") == 0
    by_date = df.withColumn("opens_file", is_first_in_file).groupBy("updated_date")
    return by_date.agg(
        F.count("*").alias("rows"), F.count_if("opens_file").alias("files"), *extra_aggs
    )
