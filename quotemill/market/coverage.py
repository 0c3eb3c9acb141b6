"""Measure uneven coverage in the market history and its effect on totals and averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.search import count_at_most
from quotemill.timeseries.closes import asset_day_window, collect_observed_days


def daily_totals(history: DataFrame) -> DataFrame:
    """Count non-null names and sum market cap over all rows per date, including duplicates."""
    return history.groupBy("updated_date").agg(
        F.count("name").alias("coin_count"),
        F.sum("market_cap").alias("total_market_cap"),
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find each asset's missing date ranges and count the market-wide outage days in each.

    A gap is open if it extends to the latest date, meaning the asset has not reappeared.
    """
    asset_dates = history.select("id", "updated_date").dropna()
    observed_days = collect_observed_days(asset_dates)
    latest_date = F.date_from_unix_date(F.lit(max(observed_days, default=0)))
    gaps = (
        asset_dates.distinct()
        .withColumn("back_on", F.lead("updated_date").over(asset_day_window()))
        .select(
            "id",
            F.date_add("updated_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub("back_on", 1), latest_date).alias("gap_end"),
            F.isnull("back_on").alias("is_open"),
        )
        .filter("gap_start <= gap_end")
    )
    gap_days = F.datediff("gap_end", "gap_start") + 1
    start_day = F.unix_date("gap_start")
    end_day = F.unix_date("gap_end")
    market_days = count_at_most(observed_days, end_day) - count_at_most(
        observed_days, start_day - 1
    )
    return gaps.select(
        "id",
        "gap_start",
        "gap_end",
        gap_days.alias("gap_days"),
        (gap_days - market_days).alias("outage_days"),
        "is_open",
    )


def day_weighted_averages(history: DataFrame, key_col: str = "name") -> DataFrame:
    """Average market cap and price per key, with equal weight per day and equal weight per row."""
    daily_sums = (
        history.filter(F.isnotnull("updated_date"))
        .groupBy(key_col, "updated_date")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("market_cap").cast("double")).alias("caps"),
            F.sum("current_price").alias("prices"),
        )
    )
    return daily_sums.groupBy(key_col).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("day_count"),
        F.avg(F.try_divide("caps", "rows")).alias("day_weighted_cap"),
        F.avg(F.try_divide("prices", "rows")).alias("day_weighted_price"),
        (F.sum("caps") / F.sum("rows")).alias("row_weighted_cap"),
        (F.sum("prices") / F.sum("rows")).alias("row_weighted_price"),
    )
