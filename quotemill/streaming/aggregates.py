"""Streaming aggregations. Partial aggregation before the shuffle prevents skew from hot assets."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import (
    epoch_day,
    epoch_hour,
    hour_start,
    parse_instant,
    utc_date,
)
from quotemill.quality import rules
from quotemill.rankings import measures
from quotemill.rankings.leaderboard import Leaderboard
from quotemill.rankings.scoring import DEFAULT_SCORING, Scoring
from quotemill.sources import files, scratch
from quotemill.sources.store import DatedTable, replace_table, write_once
from quotemill.streaming.runner import run_available_now

_CANDLE_KEY = ["id", "hour_start"]
_SESSION_SCHEMA = (
    "id string, first_update timestamp, last_update timestamp, record_count bigint, "
    "batch_id bigint, end_date date"
)


def keep_hourly_candles(records: DataFrame, folder: str) -> DataFrame:
    """Maintain hourly OHLC candles per asset in `<folder>/candles` and return them.

    Each micro-batch appends partial candles with their open and close timestamps. These are merged
    by asset and hour on read, so late records correct a candle without rewriting existing rows.
    """
    price = F.col("current_price")
    ts = F.col("last_updated")
    ticks_df = (
        rules.keyed_quotes(records)
        .filter(price > 0)
        .withColumns(
            {f"{prefix}_price": price for prefix in ("open", "high", "low", "close")}
        )
        .withColumns(
            {"hour_start": hour_start(epoch_hour(ts)), "opened": ts, "closed": ts}
        )
        .withColumn("record_count", F.lit(1))
    )
    ticks_df = ticks_df.select(*_merge_candles(ticks_df).columns)

    def build_partial_candles(batch_df: DataFrame, batch_id: int) -> DataFrame:
        metadata = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "candle_date": utc_date("hour_start"),
        }
        return _merge_candles(batch_df).withColumns(metadata)

    schema = build_partial_candles(ticks_df, 0).schema
    table = DatedTable(records.sparkSession, f"{folder}/candles", schema, "candle_date")

    @scratch.scope()
    def append_candles(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = scratch.materialize(build_partial_candles(batch_df, batch_id))
        is_same_batch = table.on_dates(table.dates_of(partials_df)) & (
            F.col("batch_id") == batch_id
        )
        table.append_new(partials_df, _CANDLE_KEY, is_same_batch)

    run_available_now(
        records.sparkSession,
        folder,
        {"candles": ticks_df.writeStream.foreachBatch(append_candles)},
    )
    return _merge_candles(table.read()).drop("opened", "closed")


def _merge_candles(partials_df: DataFrame) -> DataFrame:
    negated_open_time = F.negative(F.unix_micros("opened"))
    return partials_df.groupBy(*_CANDLE_KEY).agg(
        F.max_by("open_price", F.struct(negated_open_time, "open_price")).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", F.struct("closed", "close_price")).alias("close_price"),
        F.sum("record_count").alias("record_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def keep_update_sessions(
    records: DataFrame, folder: str, gap: timedelta = timedelta(hours=36)
) -> DataFrame:
    """Sessionize each asset's updates into `<folder>/sessions` and return the table.

    Updates at most `gap` apart belong to the same session, so a late record can merge two sessions.
    The table is partitioned by session end date, and each micro-batch rewrites only the affected
    partitions.
    """
    table = DatedTable(
        records.sparkSession, f"{folder}/sessions", _SESSION_SCHEMA, "end_date"
    )
    gap_us = gap // timedelta(microseconds=1)
    ts_us = F.unix_micros("at")

    @scratch.scope()
    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into gap-sized time buckets; updates in a bucket always share a session.
        buckets_df = scratch.materialize(
            batch_df.groupBy("id", ts_us - F.pmod(ts_us, gap_us + 1))
            .agg(
                F.min("at"),
                F.max("at"),
                F.count("*"),
                F.min(ts_us) - gap_us,
                F.max(ts_us) + gap_us,
            )
            .toDF(
                "id",
                "stretch",
                "first_update",
                "last_update",
                "record_count",
                "since",
                "until",
            )
        )
        (min_epoch_day,) = buckets_df.select(
            F.min(epoch_day(F.timestamp_micros("since")))
        ).first()
        existing_df = table.read_for_update().filter(
            F.unix_date("end_date") >= min_epoch_day
        )
        if not existing_df.filter(F.col("batch_id") == batch_id).isEmpty():
            return

        ranges_df = buckets_df.select(F.col("id").alias("asset"), "since", "until")
        overlaps = [
            F.col("id") == F.col("asset"),
            F.unix_micros("last_update") >= F.col("since"),
            F.unix_micros("first_update") <= F.col("until"),
        ]
        affected_df = scratch.materialize(existing_df.join(ranges_df, overlaps, "semi"))
        metadata = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "end_date": utc_date("last_update"),
        }
        intervals_df = buckets_df.unionByName(affected_df, allowMissingColumns=True)
        merged_df = scratch.materialize(
            _merge_sessions(intervals_df, gap_us).withColumns(metadata)
        )
        new_dates = table.dates_of(merged_df)
        old_dates = table.dates_of(affected_df)
        unchanged_df = existing_df.filter(table.on_dates(new_dates | old_dates)).join(
            ranges_df, overlaps, "anti"
        )
        table.rewrite_dates(
            merged_df.unionByName(unchanged_df), vacated=old_dates - new_dates
        )

    updates_df = records.select(
        "id", parse_instant("last_updated").alias("at")
    ).dropna()
    run_available_now(
        records.sparkSession,
        folder,
        {"sessions": updates_df.writeStream.foreachBatch(upsert_sessions)},
    )
    return table.read().drop("batch_id", "end_date")


def _merge_sessions(intervals_df: DataFrame, gap_us: int) -> DataFrame:
    """Merge each asset's intervals that overlap or are at most `gap_us` microseconds apart."""
    asset_window = Window.partitionBy("id").orderBy("first_update")
    preceding = asset_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_us = F.unix_micros("first_update") - F.unix_micros(
        F.max("last_update").over(preceding)
    )
    return (
        intervals_df.withColumn("opens", idle_us > gap_us)
        .withColumn("session", F.count_if("opens").over(asset_window))
        .groupBy("id", "session")
        .agg(
            F.min("first_update").alias("first_update"),
            F.max("last_update").alias("last_update"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("session")
    )


def keep_leaderboard(
    records: DataFrame,
    history: DataFrame,
    folder: str,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Maintain a leaderboard over `history` and all valid records in `<folder>/leaderboard`.

    The history is aggregated by name on the first run only. Returns the leaderboard table.
    """
    spark = records.sparkSession
    path = f"{folder}/leaderboard"
    baseline_df = write_once(
        measures.totals(history, "name"), f"{folder}/opening_totals"
    )

    @scratch.scope()
    def publish(totals_df: DataFrame) -> None:
        measures_df = measures.with_measures(
            measures.merge_totals(totals_df, ["name"]), scoring
        )
        replace_table(Leaderboard(measures_df, scoring=scoring).standings(), path)

    stream_totals_df = measures.totals(records.filter(rules.is_valid()), "name")
    writer = stream_totals_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: publish(baseline_df.unionByName(batch_df))
    )
    run_available_now(spark, folder, {"totals": writer})
    if not files.exists(spark, path):
        publish(baseline_df)
    return spark.read.parquet(path)
