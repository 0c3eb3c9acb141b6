"""Streaming alerts for large price moves and range breakouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite_positive
from quotemill.functions.times import parse_fetch_time, utc_date
from quotemill.operators.groups import max_row_per_key
from quotemill.operators.running import RunningAggregate, with_running_aggregates
from quotemill.operators.skew import find_hot_keys, salted_join
from quotemill.quality.rules import keyed_quotes
from quotemill.sources import scratch
from quotemill.sources.state import RollingState
from quotemill.sources.store import DatedTable, read_or_empty, write_once
from quotemill.streaming.backlog import Backlog
from quotemill.streaming.runner import run_available_now

_INITIAL_SEQUENCE_NUMBER = -(2**62)
_QUOTE_SCHEMA = "id string, last_updated timestamp, current_price double"
_ALERT_SCHEMA = (
    f"{_QUOTE_SCHEMA}, previous_updated timestamp, previous_price double, price_change double, "
    "alert_date date"
)


def raise_price_alerts(records: DataFrame, folder: str, move: float = 0.1) -> DataFrame:
    """Append quotes with a relative price change of at least `move` to `<folder>/alerts`.

    Pending records are processed in fetch time order, regardless of batching. A quote is accepted
    only if it is newer than every quote seen for its asset, so late, duplicate and revised records
    trigger no alerts. Changes are measured against the asset's last accepted quote, which is
    persisted between runs. Returns the alerts table.
    """
    spark = records.sparkSession
    table = DatedTable(spark, f"{folder}/alerts", _ALERT_SCHEMA, "alert_date")
    quote_state = RollingState(spark, f"{folder}/last_quotes", _QUOTE_SCHEMA)
    price = F.col("current_price")
    prev_price = F.col("previous_price")

    @scratch.scope()
    def process_batch(batch_df: DataFrame) -> None:
        accepted_df = scratch.materialize(
            _accept_new_quotes(quote_state.read(), batch_df)
        )
        alerts_df = accepted_df.filter(
            (price >= prev_price * (1 + move)) | (price <= prev_price * (1 - move))
        )
        alerts_df = alerts_df.withColumns(
            {
                "price_change": price / prev_price - 1,
                "alert_date": utc_date("last_updated"),
            }
        )
        table.append_new(
            alerts_df, ["id", "last_updated"], table.on_dates(table.dates_of(alerts_df))
        )
        latest_df = max_row_per_key(
            accepted_df, ["id"], ["last_updated", "current_price"]
        )
        quote_state.commit(latest_df, progress=None)

    # Files without a parseable fetch time sort first.
    sequence_number = F.coalesce(
        F.unix_seconds(parse_fetch_time("source_file")),
        F.lit(_INITIAL_SEQUENCE_NUMBER + 1),
    )
    quotes_df = keyed_quotes(records).filter(is_finite_positive(price))
    quotes_df = quotes_df.select(
        "id", "last_updated", price, sequence_number.alias("turn")
    )
    backlog = Backlog(spark, folder)
    run_available_now(
        spark, folder, {"alerts": quotes_df.writeStream.foreachBatch(backlog.stage)}
    )
    for batch_df in backlog.in_order("turn"):
        process_batch(batch_df)
    backlog.settle()
    return table.read().drop("alert_date")


def _accept_new_quotes(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the quotes in state plus accepted new quotes, pairing each new one with the previous.

    Sequential processing would limit each asset to one task. Instead, a quote is accepted if and
    only if no newer quote was fetched before it. This is a running aggregate, so hot keys can be
    split across tasks.
    """
    sequenced_df = state_df.withColumn(
        "turn", F.lit(_INITIAL_SEQUENCE_NUMBER)
    ).unionByName(incoming_df)
    candidates_df = sequenced_df.withColumn("seniority", F.negative("turn"))
    deduplicated_df = scratch.materialize(
        max_row_per_key(
            candidates_df, ["id", "last_updated"], ["seniority", "current_price"]
        )
    )
    hot_keys = find_hot_keys(deduplicated_df, "id")
    lookahead_aggs = {"newer": RunningAggregate("max", "seniority", later=True)}
    accepted_df = (
        with_running_aggregates(
            deduplicated_df, "id", "last_updated", lookahead_aggs, hot=hot_keys
        )
        .filter("newer IS NULL OR newer <= seniority")
        .drop("newer", "seniority")
    )
    lag_aggs = {
        "previous_updated": RunningAggregate("nearest", "last_updated"),
        "previous_price": RunningAggregate("nearest", "current_price"),
    }
    return with_running_aggregates(
        accepted_df, "id", "last_updated", lag_aggs, hot=hot_keys
    )


def flag_range_breakouts(
    records: DataFrame, history: DataFrame, folder: str
) -> DataFrame:
    """Append records priced outside their asset's historical range to `<folder>/breakouts`.

    Ranges are computed on the first run and stay fixed. A salted join spreads assets that are hot
    keys in `history` across multiple tasks. Returns the breakouts table.
    """
    spark = records.sparkSession
    price = F.col("current_price")
    ranges_df = (
        history.filter(F.isnotnull("id") & is_finite_positive(price))
        .groupBy("id")
        .agg(F.min(price), F.max(price), F.count("*"))
        .toDF("id", "stored_low", "stored_high", "count")
    )
    ranges_df = write_once(ranges_df, f"{folder}/ranges")
    direction = F.when(price > F.col("stored_high"), "up").when(
        price < F.col("stored_low"), "down"
    )
    quotes_df = keyed_quotes(records).filter(price > 0)
    quotes_df = quotes_df.select("source_file", "id", "last_updated", price)
    breakouts_df = (
        salted_join(
            quotes_df,
            ranges_df,
            ["id"],
            ["source_file", "last_updated"],
            loads=ranges_df,
        )
        .select(
            *quotes_df.columns,
            "stored_low",
            "stored_high",
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )
    path = f"{folder}/breakouts"
    writer = breakouts_df.writeStream.format("parquet").option("path", path)
    run_available_now(spark, folder, {"breakouts": writer})
    return read_or_empty(spark, path, breakouts_df.schema)
