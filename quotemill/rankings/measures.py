"""The three measures used to rank assets: mean market cap, mean price and peak volume ratio.

They are derived from mergeable partial aggregates (totals), so the same code supports a single pass
over the history, a day-by-day replay and incremental jobs.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName
from quotemill.functions.numbers import ratio_or_zero, rounded_ratio
from quotemill.rankings.scoring import DEFAULT_SCORING, Scoring

TOTALS_SCHEMA = "row_count bigint, cap_sum double, price_sum double, peak_ratio double"

_MERGE_AGGREGATES = {
    "row_count": F.sum,
    "cap_sum": F.sum,
    "price_sum": F.sum,
    "peak_ratio": F.max,
}


def is_traded() -> Column:
    """Check that volume and market cap are both non-zero, so the observation has a volume ratio."""
    return (F.col("total_volume") != 0) & (F.col("market_cap") != 0)


def with_volume_ratio(
    history: DataFrame, scale: int = DEFAULT_SCORING.ratio_places
) -> DataFrame:
    """Filter to traded observations and add the ratio of volume to market cap."""
    ratio = ratio_or_zero("total_volume", "market_cap", scale)
    return history.filter(is_traded()).withColumn("vol_market_ratio", ratio)


def totals(history: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate validated observations into totals per key."""
    return history.groupBy(*keys).agg(*_build_totals_aggregates())


def merge_totals(
    partial_totals: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial totals per key; `extra_aggs` adds aggregates of other columns."""
    merge_aggs = (
        agg_fn(column).alias(column) for column, agg_fn in _MERGE_AGGREGATES.items()
    )
    return partial_totals.groupBy(*keys).agg(*merge_aggs, *extra_aggs)


def accumulate_totals(partial_totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's partial totals with the totals over its window frame."""
    return partial_totals.withColumns(
        {
            column: agg_fn(column).over(window)
            for column, agg_fn in _MERGE_AGGREGATES.items()
        }
    )


def with_measures(
    asset_totals: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Replace totals with the three measures. The ratio is null for assets that never traded."""
    measures = {
        "avg_market_cap": F.try_divide("cap_sum", "row_count"),
        "average_price": rounded_ratio("price_sum", "row_count", scoring.price_places),
        "vol_market_ratio": F.round("peak_ratio", scoring.ratio_places),
    }
    return asset_totals.withColumns(measures).drop(*_MERGE_AGGREGATES)


def compute_asset_measures(
    history: DataFrame, key: str = "name", scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute the three measures and the `total_volume` at the peak ratio per key, in one pass.

    If several observations tie on the rounded peak ratio, the largest volume is used.
    """
    ratio = rounded_ratio("total_volume", "market_cap", scoring.ratio_places)
    peak = F.max(F.when(is_traded(), F.struct(ratio, "total_volume")))
    totals_df = history.groupBy(key).agg(
        *_build_totals_aggregates(), peak["total_volume"].alias("total_volume")
    )
    return with_measures(totals_df, scoring)


def _build_totals_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum(F.col("market_cap").cast("double")).alias("cap_sum"),
        F.sum("current_price").alias("price_sum"),
        F.max(F.when(is_traded(), F.try_divide("total_volume", "market_cap"))).alias(
            "peak_ratio"
        ),
    ]
