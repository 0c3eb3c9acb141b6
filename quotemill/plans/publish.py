"""Job that builds the six analytics tables from the history table."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.rankings import observations
from quotemill.rankings.leaderboard import Leaderboard
from quotemill.rankings.scoring import DEFAULT_SCORING, RANK_COLUMN_BY_MEASURE, Scoring
from quotemill.sources import scratch
from quotemill.sources.store import (
    DatedTable,
    get_history_table,
    read_or_empty,
    replace_table,
)

# Published table names. SINGLE_RANKINGS maps each ranking table to the measure it ranks by.
CURRENT_BY_PRICE = "curr_top_price"
CURRENT_BY_CAP = "curr_top_market"
SINGLE_RANKINGS = {
    "avg_market_cap": "avg_market_cap",
    "avg_price": "average_price",
    "vol_market_ratio": "vol_market_ratio",
}
LEADERBOARD = "top_performing_assets"


def publish_analytics(
    spark: SparkSession,
    history_dir: str,
    analytics_dir: str,
    *,
    scoring: Scoring = DEFAULT_SCORING,
) -> None:
    """Write the two latest-date tables and the four all-time tables. Safe to rerun.

    The latest-date tables keep their earlier partitions; the others are overwritten. The two groups
    are independent and run concurrently. Commits are per table, not atomic across all six.
    """
    history = get_history_table(spark, history_dir).read()
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inherit_context(_publish_latest_date), history, analytics_dir),
            pool.submit(
                inherit_context(_publish_rankings), history, analytics_dir, scoring
            ),
        ]
    for future in futures:
        future.result()


@scratch.scope()
def _publish_latest_date(history: DataFrame, analytics_dir: str) -> None:
    by_price = observations.rank_current(history, "current_price", "current_price_rank")
    by_cap = observations.sort_by_date_and_market_cap(
        by_price.drop("current_price_rank")
    )
    spark = history.sparkSession
    price_table = DatedTable(
        spark, f"{analytics_dir}/{CURRENT_BY_PRICE}", by_price.schema
    )
    price_table.replace_dates(by_price)
    cap_table = DatedTable(spark, f"{analytics_dir}/{CURRENT_BY_CAP}", by_cap.schema)
    cap_table.replace_dates(by_cap, keep_order=True)


@scratch.scope()
def _publish_rankings(history: DataFrame, analytics_dir: str, scoring: Scoring) -> None:
    leaderboard = Leaderboard.of(
        history, scoring=scoring, with_volume=True, reused=True
    )
    for table, measure in SINGLE_RANKINGS.items():
        replace_table(leaderboard.ranking(measure), f"{analytics_dir}/{table}")
    replace_table(leaderboard.full(), f"{analytics_dir}/{LEADERBOARD}")


def read_published(spark: SparkSession, analytics_dir: str) -> DataFrame:
    """Union all six tables into a common schema with each one's main `metric` and `metric_rank`."""
    metric_specs = {
        CURRENT_BY_PRICE: ("current_price", "double", "current_price_rank"),
        CURRENT_BY_CAP: ("market_cap", "bigint", "unranked"),
        **{
            table: (name, "double", RANK_COLUMN_BY_MEASURE[name])
            for table, name in SINGLE_RANKINGS.items()
        },
        LEADERBOARD: ("top_performing_score", "double", "top_performing_rank"),
    }

    def read_summary(
        table: str, metric_col: str, metric_type: str, rank_col: str
    ) -> DataFrame:
        # Columns missing from a table are read as null.
        schema = f"name string, {metric_col} {metric_type}, {rank_col} int, updated_date date"
        return read_or_empty(spark, f"{analytics_dir}/{table}", schema).select(
            F.lit(table).alias("table_name"),
            "name",
            "updated_date",
            F.col(metric_col).cast("double").alias("metric"),
            F.col(rank_col).alias("metric_rank"),
        )

    return reduce(
        DataFrame.union,
        (read_summary(table, *spec) for table, spec in metric_specs.items()),
    )
