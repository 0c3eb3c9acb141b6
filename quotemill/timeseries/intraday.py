"""Quote-level analyses. Quotes per asset are unbounded, so hot keys are split to handle skew."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite
from quotemill.functions.times import DAY_MICROS, utc_date, week_start
from quotemill.operators.ranking import exact_medians
from quotemill.operators.running import RunningAggregate, with_running_aggregates
from quotemill.operators.skew import find_hot_keys
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import quotes

# Weights up to 2 ** 256 fit in a double, and terms decayed by that factor are below its precision.
_HALF_LIVES_PER_ERA = 256


def weekly_candles(history: DataFrame) -> DataFrame:
    """Compute weekly OHLC candles per asset, with weeks starting on Monday at 00:00 UTC."""
    week = week_start(utc_date("last_updated")).alias("week_start")
    return (
        quotes(history)
        .groupBy("id", week)
        .agg(
            F.min_by("price", "last_updated").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "last_updated").alias("close_price"),
            F.count("*").alias("quote_count"),
        )
    )


def compute_trailing_day_stats(history: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour high, low, count and price change for each quote.

    A sliding frame would be rescanned for every row, which is quadratic in the polling rate.
    Instead, each quote emits an expiry event 24 hours later, when it leaves the window. A quote's
    window then consists of the earlier quotes and the later expiry events on its UTC day, and both
    can be computed as running aggregates.
    """
    price = F.col("price")
    quote_micros = F.unix_micros("last_updated")
    is_quote = F.col("is_quote")
    events_df = (
        quotes(history)
        .withColumn("is_quote", F.explode(F.lit([True, False])))
        .withColumn(
            "at",
            F.timestamp_micros(
                quote_micros + F.when(is_quote, 0).otherwise(DAY_MICROS)
            ),
        )
        .withColumns(
            {"quoted": F.when(is_quote, price), "echoed": F.when(~is_quote, price)}
        )
    )
    running_aggs = {
        "others": RunningAggregate("sum", F.when(is_quote, 1).otherwise(-1)),
        "earlier_at": RunningAggregate("nearest", F.when(~is_quote, quote_micros)),
        "earlier": RunningAggregate("nearest", "echoed"),
        "high_today": RunningAggregate("max", "quoted", daily=True),
        "low_today": RunningAggregate("min", "quoted", daily=True),
        "high_yesterday": RunningAggregate("max", "echoed", later=True, daily=True),
        "low_yesterday": RunningAggregate("min", "echoed", later=True, daily=True),
    }
    hot_keys = find_hot_keys(history, "id")
    aggregated_df = with_running_aggregates(
        events_df, "id", "at", running_aggs, hot=hot_keys, ties=["is_quote"]
    )
    earlier_price = F.when(
        quote_micros - F.col("earlier_at") <= 2 * DAY_MICROS, F.col("earlier")
    )
    return aggregated_df.filter(is_quote).select(
        "id",
        "last_updated",
        price,
        F.greatest(price, "high_today", "high_yesterday").alias("trailing_high"),
        F.least(price, "low_today", "low_yesterday").alias("trailing_low"),
        (F.col("others") + 1).alias("trailing_count"),
        earlier_price.alias("earlier_price"),
        ((price / earlier_price - 1) * 100).alias("change_percentage"),
    )


def smoothed_prices(history: DataFrame, half_life_days: float = 1.0) -> DataFrame:
    """Compute each asset's exponential moving average as of the last quote of each UTC day.

    Quotes are irregularly spaced. The recurrence unrolls to a sum in which each quote is weighted
    by the time since the previous quote and then decays. Scaling the terms to a common origin makes
    them additive. The origin resets every era (a fixed number of half-lives), so the scale factor
    never overflows, regardless of the length of the history.
    """
    half_life_micros = round(half_life_days * DAY_MICROS)
    era_micros = _HALF_LIVES_PER_ERA * half_life_micros
    quote_micros = F.unix_micros("last_updated")
    era_offset = F.pmod(quote_micros, era_micros)
    scale = F.pow(2.0, era_offset / half_life_micros)
    elapsed_half_lives = (quote_micros - F.unix_micros("previous")) / half_life_micros
    weight = F.coalesce(-F.expm1(elapsed_half_lives * -math.log(2)), F.lit(1.0))

    running_aggs = {"previous": RunningAggregate("nearest", "last_updated")}
    partial_sums_df = (
        with_running_aggregates(
            quotes(history),
            "id",
            "last_updated",
            running_aggs,
            hot=find_hot_keys(history, "id"),
        )
        .groupBy(
            "id",
            (quote_micros - era_offset).alias("era"),
            utc_date("last_updated").alias("quote_date"),
        )
        .agg(
            F.sum(F.col("price") * weight * scale).alias("terms"),
            F.max_by("price", "last_updated").alias("last_price"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    current_era_sum = F.sum("terms").over(
        Window.partitionBy("id", "era").orderBy("quote_date")
    )
    asset_window = Window.partitionBy("id")
    previous_era_sum = F.sum("terms").over(
        asset_window.orderBy("era").rangeBetween(-era_micros, -era_micros)
    )
    smoothed_price = (
        current_era_sum + F.zeroifnull(previous_era_sum) * 0.5**_HALF_LIVES_PER_ERA
    ) / scale
    next_date = F.lead("quote_date").over(asset_window.orderBy("era", "quote_date"))
    return (
        partial_sums_df.withColumns(
            {"smoothed_price": smoothed_price, "next_date": next_date}
        )
        .filter(~F.equal_null("next_date", "quote_date"))
        .select("id", "quote_date", "last_price", "smoothed_price")
    )


def price_outliers(
    history: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Return observations priced more than `factor` times above or below the asset's weekly median."""
    group_keys = ["id", "week"]
    price = F.col("current_price")
    median = F.col("median_price")
    observations_df = (
        history.filter("id IS NOT NULL AND updated_date IS NOT NULL")
        .filter(is_finite(price))
        .select("id", "updated_date", "last_updated", price)
        .withColumn("week", week_start("updated_date"))
    )
    hot_keys = find_hot_keys(history, "id")
    is_hot_key = F.col("id").isin(hot_keys)

    week_window = Window.partitionBy(*group_keys)
    with_median_df = observations_df.filter(~is_hot_key).withColumns(
        {
            "median_price": F.median(price).over(week_window),
            "rows": F.count("*").over(week_window),
        }
    )
    if hot_keys:
        skewed_df = observations_df.filter(is_hot_key)
        counts_df = skewed_df.groupBy(*group_keys).agg(F.count("*").alias("rows"))
        weekly_stats_df = exact_medians(
            skewed_df, "current_price", "median_price", within=group_keys
        ).join(counts_df, group_keys)
        with_median_df = with_median_df.unionByName(
            skewed_df.join(materialize(weekly_stats_df), group_keys)
        )

    is_outlier = (price > median * factor) | (price < median / factor)
    return with_median_df.filter(
        (F.col("rows") >= min_rows) & (median > 0) & is_outlier
    ).drop("week", "rows")
