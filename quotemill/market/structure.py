"""Market cap distribution metrics and cap-weighted indices."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.ranking import cumulative_counts, with_rank
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import (
    asset_day_window,
    compute_daily_closes,
    previous_day_value,
)


def _closing_caps(history: DataFrame) -> DataFrame:
    return compute_daily_closes(history, "market_cap").drop("close_price")


def rank_movers(history: DataFrame) -> DataFrame:
    """Return each asset's daily market cap rank and places gained since the previous day."""
    ranked = with_rank(
        _closing_caps(history), "market_cap", "cap_rank", within=["updated_date"]
    )
    return ranked.withColumn(
        "previous_rank", previous_day_value("cap_rank")
    ).withColumn("places_gained", F.col("previous_rank") - F.col("cap_rank"))


def concentration(history: DataFrame) -> DataFrame:
    """Compute daily top-1 and top-10 market shares, Herfindahl index and Gini coefficient.

    The Gini calculation avoids pairwise comparisons by weighting each cap by the number of
    smaller caps minus the number of larger caps.
    """
    cap_counts = cumulative_counts(
        _closing_caps(history).filter("market_cap > 0"),
        "market_cap",
        within=["updated_date"],
        descending=True,
    )
    cap = F.col("market_cap").cast("double")
    num_equal = F.col("rows_equal")
    num_larger = F.col("rows_ahead")
    num_smaller = F.col("rows_total") - num_larger - num_equal
    num_assets = F.sum(num_equal)
    total_cap = F.sum(F.col("market_cap") * num_equal)

    def top_k_share(k: int):
        return (
            F.sum(F.when(num_larger < k, cap * F.least(num_equal, k - num_larger)))
            / total_cap
        )

    return cap_counts.groupBy("updated_date").agg(
        num_assets.alias("asset_count"),
        total_cap.alias("total_cap"),
        top_k_share(1).alias("top1_share"),
        top_k_share(10).alias("top10_share"),
        (F.sum(cap * cap * num_equal) / total_cap / total_cap).alias("hhi"),
        (
            F.sum(cap * num_equal * (num_smaller - num_larger)) / num_assets / total_cap
        ).alias("gini"),
    )


def tier_rollup(history: DataFrame) -> DataFrame:
    """Aggregate trading activity by month and market cap tier (digit count), with subtotals."""
    dimension_cols = ["month_start", "cap_digits"]
    # Pre-aggregate by asset to reduce the number of rows the cube expands.
    asset_stats = (
        history.filter("updated_date IS NOT NULL AND market_cap > 0")
        .groupBy(
            F.trunc("updated_date", "month").alias("month_start"),
            F.length(F.col("market_cap").cast("string")).alias("cap_digits"),
            "id",
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.try_divide("total_volume", "market_cap")).alias("ratios"),
            F.count_if(F.col("total_volume") == 0).alias("idle"),
        )
    )
    grain = F.get(
        F.lit(["month_tier", "month", "tier", "all"]), F.grouping_id().cast("int")
    )
    cube = asset_stats.cube(*dimension_cols).agg(
        grain.alias("grain"),
        F.sum("rows").alias("row_count"),
        F.count_distinct("id").alias("asset_count"),
        (F.sum("ratios") / F.sum("rows")).alias("mean_ratio"),
        F.sum("idle").alias("zero_volume_rows"),
    )
    metric_cols = ["row_count", "asset_count", "mean_ratio", "zero_volume_rows"]
    return cube.select("grain", *dimension_cols, *metric_cols)


def cap_weighted_index(history: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked index, using only assets with a close at both ends of each period."""
    price = F.col("close_price")
    weight = F.col("weight")
    asset_returns = compute_daily_closes(history, "market_cap").select(
        "updated_date",
        F.lag("updated_date").over(asset_day_window()).alias("since"),
        F.lag("market_cap").over(asset_day_window()).cast("double").alias("weight"),
        (price / F.lag(price).over(asset_day_window()) - 1).alias("change"),
    )
    valid_weight = F.when(weight > 0, weight)
    period_returns = asset_returns.groupBy("updated_date", "since").agg(
        F.count(valid_weight).alias("members"),
        (F.sum(valid_weight * F.col("change")) / F.sum(valid_weight)).alias("change"),
    )
    shortest_periods = period_returns.groupBy("updated_date").agg(
        F.max(F.struct("since", "members", "change")).alias("span")
    )
    # Only one row per calendar date remains, so an unpartitioned window is safe.
    date_window = Window.orderBy("updated_date")
    is_consecutive = F.col("span.since") == F.lag("updated_date").over(date_window)
    index_returns = shortest_periods.select(
        "updated_date",
        F.zeroifnull(F.when(is_consecutive, F.col("span.members"))).alias(
            "member_count"
        ),
        F.zeroifnull(F.when(is_consecutive, F.col("span.change"))).alias(
            "index_return"
        ),
    )
    cumulative_growth = F.product(F.col("index_return") + 1).over(date_window)
    return index_returns.withColumn("index_level", cumulative_growth * base_level)


def capped_weights(history: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute daily market cap weights, redistributing any excess over `max_weight`.

    No iteration is needed. Capping exactly the `k` largest assets implies a weight per unit of
    market cap for the rest, and the correct `k` maximizes that value. Dates with fewer than
    `1 / max_weight` assets cannot satisfy the limit and fall back to equal weights.
    """
    closes = materialize(_closing_caps(history).filter("market_cap > 0"))
    cap = F.col("market_cap")
    decimal_cap = F.col("market_cap").cast("decimal(28, 0)")
    daily_totals = closes.groupBy("updated_date").agg(
        F.count("*").alias("assets"), F.sum(decimal_cap).alias("total")
    )
    rank_window = Window.partitionBy("updated_date").orderBy(cap.desc())
    preceding_window = rank_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    top_assets = (
        closes.select(
            "updated_date", cap, F.row_number().over(rank_window).alias("place")
        )
        .filter(F.col("place") <= math.ceil(1 / max_weight))
        .withColumn("capped", F.zeroifnull(F.sum(decimal_cap).over(preceding_window)))
    )
    unit_weight = (1 - (F.col("place") - 1) * max_weight) / (
        F.col("total") - F.col("capped")
    ).cast("double")
    daily_stats = (
        top_assets.join(daily_totals, "updated_date")
        .groupBy(
            "updated_date", "assets", F.col("total").cast("double").alias("total_cap")
        )
        .agg(F.max(unit_weight).alias("unit"))
    )
    equal_weight = 1 / F.col("assets")
    weight = F.when(equal_weight > max_weight, equal_weight).otherwise(
        F.least(cap * F.col("unit"), F.lit(max_weight))
    )
    # Safe to broadcast: there is only one narrow row per calendar date.
    return closes.join(F.broadcast(daily_stats), "updated_date").select(
        "updated_date",
        "id",
        (cap / F.col("total_cap")).alias("raw_weight"),
        weight.alias("capped_weight"),
    )
