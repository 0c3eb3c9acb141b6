"""Filters and rankings for individual observations, as opposed to per-asset aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.groups import max_row_per_key
from quotemill.operators.ranking import cumulative_counts, with_rank
from quotemill.rankings.measures import with_volume_ratio
from quotemill.rankings.scoring import DEFAULT_SCORING

CURRENT_COLUMNS = (
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "updated_date",
    "total_volume",
)


def latest_date(history: DataFrame) -> DataFrame:
    """Return a single row with the maximum `updated_date`."""
    return history.agg(F.max("updated_date").alias("latest_date"))


def days_before_latest(history: DataFrame, days: int) -> Column:
    """Return the latest date minus `days` as a lazy scalar subquery, allowing partition pruning."""
    return latest_date(history).select(F.date_sub("latest_date", days)).scalar()


def filter_recent_days(history: DataFrame, days: int) -> DataFrame:
    """Return observations from the last `days` calendar days, ending on the latest date."""
    return history.filter(F.col("updated_date") > days_before_latest(history, days))


def get_current_observations(history: DataFrame) -> DataFrame:
    """Return the report columns for the latest date, excluding assets last seen earlier."""
    return filter_recent_days(history, 1).select(*CURRENT_COLUMNS)


def rank_current(history: DataFrame, value_column: str, rank_column: str) -> DataFrame:
    """Rank and sort the latest date's observations by `value_column` descending."""
    return with_rank(
        get_current_observations(history), value_column, rank_column, ordered=True
    )


def sort_by_date_and_market_cap(observations: DataFrame) -> DataFrame:
    """Sort observations by date ascending, then by market cap descending."""
    return _sort_with_partition_tiebreak(
        observations, F.asc("updated_date"), F.desc("market_cap")
    )


def get_latest_per_asset(history: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest observation for each asset, regardless of its age."""
    metric_columns = ["current_price", "market_cap", "total_volume"]
    columns = ["updated_date", "last_updated", "name", *metric_columns]
    return max_row_per_key(
        history, [key], [column for column in columns if column != key]
    )


def ratio_listing(
    history: DataFrame, scale: int = DEFAULT_SCORING.ratio_places
) -> DataFrame:
    """Return all traded observations with their volume ratio and its rank, highest ratio first.

    Rounded ratios have low cardinality, so ranks are computed from their histogram and joined back.
    """
    columns = ["name", "current_price", "market_cap", "total_volume", "updated_date"]
    ratios_df = with_volume_ratio(history.select(*columns), scale)
    ranks_df = cumulative_counts(ratios_df, "vol_market_ratio", descending=True).select(
        "vol_market_ratio", (F.col("rows_ahead") + 1).alias("ratio_position")
    )
    ranked_df = ratios_df.join(ranks_df, "vol_market_ratio").select(
        *ratios_df.columns, "ratio_position"
    )
    return _sort_with_partition_tiebreak(ranked_df, F.asc("ratio_position"))


def _sort_with_partition_tiebreak(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort with the input partition id as a tiebreaker, so a skewed key can span several tasks."""
    return df.orderBy(*sort_keys, F.spark_partition_id())
