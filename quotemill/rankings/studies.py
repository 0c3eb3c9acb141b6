"""Leaderboard analyses: rankings over time, weight sensitivity, Pareto frontier and backtesting."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.search import literal_array, count_at_most
from quotemill.operators.ranking import exact_medians, with_rank
from quotemill.operators.skyline import skyline
from quotemill.rankings import measures
from quotemill.rankings.leaderboard import Leaderboard
from quotemill.rankings.observations import filter_recent_days, latest_date
from quotemill.rankings.scoring import (
    DEFAULT_SCORING,
    RANK_COLUMN_BY_MEASURE,
    Scoring,
    weighted_score,
)
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import collect_observed_days, compute_daily_closes

STABILITY_SCORING = replace(DEFAULT_SCORING, lowest_first=("vol_market_ratio",))


def build_recent_leaderboard(
    history: DataFrame,
    days: int = 7,
    key: str = "id",
    scoring: Scoring = STABILITY_SCORING,
) -> DataFrame:
    """Build the leaderboard for the last `days` days; by default low volume ratios rank better."""
    recent_df = filter_recent_days(history, days).filter(F.isnotnull(key))
    return Leaderboard.of(recent_df, key, scoring).standings()


def build_daily_leaderboards(
    history: DataFrame, key: str = "name", scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Build a point-in-time leaderboard for each date that has observations.

    The history is aggregated to daily totals once. Each asset's running totals are then
    forward-filled until its next observation date.
    """
    dated_df = history.filter(F.isnotnull("updated_date"))
    days = collect_observed_days(dated_df)
    asset_window = Window.partitionBy(key).orderBy("position")
    running_totals_df = measures.accumulate_totals(
        measures.totals(dated_df, key, "updated_date").withColumn(
            "position", count_at_most(days, F.unix_date("updated_date"))
        ),
        asset_window,
    )
    as_of_day = F.try_element_at(literal_array(days, "int"), "held")
    daily_df = (
        measures.with_measures(running_totals_df, scoring)
        .withColumn(
            "until", F.lead("position", default=len(days) + 1).over(asset_window) - 1
        )
        .withColumn("held", F.explode(F.sequence("position", "until")))
        .withColumn("as_of_date", F.date_from_unix_date(as_of_day))
    )
    return Leaderboard(daily_df, key, scoring, within=["as_of_date"]).standings()


def weight_sensitivity(
    history: DataFrame,
    steps: int = 5,
    key: str = "name",
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Compute each asset's best, worst and mean rank over a weight grid with spacing `1 / steps`.

    `default_rank` is the rank under `scoring.weights`, which need not be on the grid.
    """
    grid = [
        (cap / steps, price / steps, (steps - cap - price) / steps)
        for cap in range(steps + 1)
        for price in range(steps + 1 - cap)
    ]
    default_weights = tuple(map(float, scoring.weights))
    trials = grid if default_weights in grid else [*grid, default_weights]

    eligible_df = Leaderboard.of(history, key, scoring).scored()
    scored_df = eligible_df.select(
        "*",
        F.posexplode(F.lit([list(weights) for weights in trials])).alias(
            "trial", "weights"
        ),
    ).select(
        key,
        "trial",
        weighted_score([F.get("weights", i) for i in range(3)]).alias("score"),
    )
    trial, rank = F.col("trial"), F.col("rank")
    grid_rank = F.when(trial < len(grid), rank)
    return (
        with_rank(scored_df, "score", "rank", within=["trial"], descending=False)
        .groupBy(key)
        .agg(
            F.max(F.when(trial == trials.index(default_weights), rank)).alias(
                "default_rank"
            ),
            F.min(grid_rank).alias("best_rank"),
            F.max(grid_rank).alias("worst_rank"),
            F.avg(grid_rank).alias("mean_rank"),
        )
    )


def find_pareto_frontier(
    history: DataFrame, key: str = "name", scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the non-dominated assets.

    An asset is dominated if another is at least as high on all three measures and higher on one.
    """
    measures_df = measures.compute_asset_measures(
        history.filter(F.isnotnull(key)), key, scoring
    )
    return skyline(
        measures_df.select(key, *RANK_COLUMN_BY_MEASURE), list(RANK_COLUMN_BY_MEASURE)
    )


def backtest(
    history: DataFrame, days: int = 14, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Summarise returns over the last `days` days by leaderboard decile at the period's start."""
    assets_df = history.filter(F.isnotnull("id"))
    date = F.col("updated_date")
    end_date = F.lit(latest_date(history).first()[0]).cast("date")
    cutoff_date = F.date_sub(end_date, days)

    standings_df = Leaderboard.of(
        assets_df.filter(date <= cutoff_date), "id", scoring
    ).standings()
    zero_based_rank = F.col("top_performing_rank").cast("bigint") - 1
    decile = (F.floor(zero_based_rank * 10 / max(standings_df.count(), 1)) + 1).cast(
        "int"
    )

    def get_close_price(day):
        return F.max(F.when(date == day, F.col("close_price")))

    returns_df = (
        compute_daily_closes(assets_df.filter(date.isin(cutoff_date, end_date)))
        .groupBy("id")
        .agg(
            (get_close_price(end_date) / get_close_price(cutoff_date) - 1).alias(
                "later_return"
            )
        )
    )
    decile_returns_df = materialize(
        standings_df.join(returns_df, "id", "left").select(
            decile.alias("decile"), "later_return"
        )
    )
    summary_df = decile_returns_df.groupBy("decile").agg(
        F.count("*").alias("asset_count"),
        F.count("later_return").alias("priced_count"),
        F.avg("later_return").alias("mean_return"),
    )
    medians_df = exact_medians(
        decile_returns_df, "later_return", "median_return", within=["decile"]
    )
    return summary_df.join(medians_df, "decile", "left")
