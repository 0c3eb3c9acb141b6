"""Market-wide report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.market import comovement, coverage, identity, sketches, structure
from quotemill.sources import tables


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with a non-null name per date."""
    return coverage.daily_totals(tables.history(spark, data_dir)).drop(
        "total_market_cap"
    )


def daily_total_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total market cap per date, newest first, and register the `asset_prices` view."""
    totals = coverage.daily_totals(
        tables.create_price_view(tables.history(spark, data_dir))
    )
    return totals.drop("coin_count").orderBy(F.desc("updated_date"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each asset's history and count the market-wide outage days in each."""
    return coverage.find_gaps(tables.history(spark, data_dir))


def day_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market cap and price per name, weighting each day equally."""
    return coverage.day_weighted_averages(tables.history(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each asset's market cap rank from day to day."""
    return structure.rank_movers(tables.history(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market share of the largest assets on each date."""
    return structure.concentration(tables.history(spark, data_dir))


def cap_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity by month and market cap tier, with subtotals and a grand total."""
    return structure.tier_rollup(tables.history(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked market index that is not distorted by listings and delistings."""
    return structure.cap_weighted_index(tables.history(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap weights, capped at 10% per asset."""
    return structure.capped_weights(tables.history(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta against the market."""
    return comovement.market_betas(tables.history(spark, data_dir))


def top_asset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 100 largest assets."""
    return comovement.top_correlations(tables.history(spark, data_dir))


def mirror_asset_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with highly correlated hourly returns, such as wrapped tokens."""
    return comovement.find_mirror_pairs(tables.read_snapshots(spark, data_dir))


def asset_name_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's name history as an SCD Type 2 table."""
    return identity.build_name_scd2(tables.history(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple assets and show the effect on their mean market cap."""
    return identity.name_collisions(tables.history(spark, data_dir))


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets that are transitively linked by shared names or symbols."""
    return identity.resolve_identities(tables.read_snapshots(spark, data_dir))


def approx_distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset counts per date and over the trailing week."""
    return sketches.estimate_distinct_assets(tables.history(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of price, market cap and volume."""
    return sketches.daily_quantiles(tables.history(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which names account for at least 1% of a week's rows."""
    return sketches.frequent_names(tables.history(spark, data_dir))


def approx_cap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each name's percentile rank by mean market cap."""
    return sketches.cap_percentiles(tables.history(spark, data_dir))
