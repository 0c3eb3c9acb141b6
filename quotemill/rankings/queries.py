"""Ranking queries over the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.rankings import leaderboard, measures, observations, studies
from quotemill.rankings.scoring import RANK_COLUMN_BY_MEASURE
from quotemill.sources import tables

_OBSERVATION_COLUMNS = ("id", "name", "updated_date", "total_volume", "market_cap")


def top_performing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank asset names by the weighted sum of their market cap, price and volume ratio ranks."""
    return leaderboard.build_leaderboard(tables.history(spark, data_dir))


def leaderboard_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five asset names on the composite leaderboard."""
    return leaderboard.Leaderboard.of(tables.history(spark, data_dir)).top(5)


def avg_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean market cap per asset name over the full history."""
    return measures.compute_asset_measures(tables.history(spark, data_dir)).select(
        "name", "avg_market_cap"
    )


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded mean price per asset name over the full history."""
    return measures.compute_asset_measures(tables.history(spark, data_dir)).select(
        "name", "average_price"
    )


def peak_ratio_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak volume ratio and the corresponding volume for each traded asset name."""
    peaks_df = measures.compute_asset_measures(
        tables.history(spark, data_dir).filter(measures.is_traded())
    )
    return peaks_df.select("name", "vol_market_ratio", "total_volume")


def avg_market_cap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank asset names by mean market cap. Also registers the `asset_prices` view."""
    prices_df = tables.create_price_view(tables.history(spark, data_dir))
    return leaderboard.rank_by_measure(prices_df, "avg_market_cap")


def avg_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank asset names by rounded mean price. Also registers the `asset_prices` view."""
    prices_df = tables.create_price_view(tables.history(spark, data_dir))
    return leaderboard.rank_by_measure(prices_df, "average_price")


def aggregate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market cap, mean price and their ranks per asset name, in one pass."""
    ranked_df = leaderboard.Leaderboard.of(tables.history(spark, data_dir)).ranked
    return ranked_df.drop("vol_market_ratio", "vol_market_rank")


def peak_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank asset names by their all-time peak volume ratio."""
    traded_df = tables.history(spark, data_dir).filter(measures.is_traded())
    return leaderboard.rank_by_measure(traded_df, "vol_market_ratio")


def join_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the leaderboard by joining the three per-measure rankings."""
    history = tables.history(spark, data_dir)
    board = leaderboard.Leaderboard.of(history, with_volume=True, reused=True)
    return leaderboard.join_rankings(*map(board.ranking, RANK_COLUMN_BY_MEASURE))


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three ranks and their weighted score for each asset name."""
    return (
        leaderboard.Leaderboard.of(tables.history(spark, data_dir))
        .scored()
        .drop(*RANK_COLUMN_BY_MEASURE)
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the history table."""
    return observations.latest_date(tables.history(spark, data_dir))


def latest_date_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations for the latest date."""
    return observations.get_current_observations(tables.history(spark, data_dir))


def current_top_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's observations, sorted by market cap descending."""
    return observations.sort_by_date_and_market_cap(
        observations.get_current_observations(tables.history(spark, data_dir))
    )


def current_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest date's observations by price."""
    history = tables.history(spark, data_dir)
    return observations.rank_current(history, "current_price", "current_price_rank")


def current_market_cap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest date's observations by market cap, keeping the provider's rank alongside."""
    history = tables.history(spark, data_dir)
    return observations.rank_current(history, "market_cap", "current_market_cap_rank")


def latest_row_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each asset, including stale and delisted assets."""
    return observations.get_latest_per_asset(tables.history(spark, data_dir))


def filter_non_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with non-zero volume and non-zero market cap."""
    return (
        tables.history(spark, data_dir)
        .filter(measures.is_traded())
        .select(*_OBSERVATION_COLUMNS)
    )


def vol_market_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume ratio of each traded observation."""
    return measures.with_volume_ratio(
        tables.history(spark, data_dir).select(*_OBSERVATION_COLUMNS)
    )


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume ratio of each traded raw record, or zero if its market cap is negative."""
    records = tables.read_snapshots(spark, data_dir)
    return measures.with_volume_ratio(
        records.select("id", "total_volume", "market_cap")
    )


def ratio_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traded observations with their volume ratio and its rank, highest ratio first."""
    return observations.ratio_listing(tables.history(spark, data_dir))


def leaderboard_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time composite leaderboard for each observed date."""
    return studies.build_daily_leaderboards(tables.history(spark, data_dir))


def recent_leaderboard_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets, keyed by id, over the last seven days; lower volume ratios rank better."""
    return studies.build_recent_leaderboard(tables.history(spark, data_dir))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each asset name's leaderboard rank to the scoring weights."""
    return studies.weight_sensitivity(tables.history(spark, data_dir))


def pareto_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset names on the Pareto frontier of the three measures; no weights are used."""
    return studies.find_pareto_frontier(tables.history(spark, data_dir))


def leaderboard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returns over the last two weeks by leaderboard decile at the period's start."""
    return studies.backtest(tables.history(spark, data_dir))
