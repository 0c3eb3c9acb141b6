"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.search import count_at_most
from quotemill.functions.times import date_range, week_start
from quotemill.sources.scratch import materialize


def estimate_distinct_assets(
    history: DataFrame, window_days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate distinct asset counts per date and over the `window_days` ending on that date.

    One HyperLogLog sketch is built per date and merged into every window containing it. The
    standard error is `1.04 / sqrt(2 ** precision)`, or 0.8% by default.
    """
    # Hash the ID first because the sketch ignores empty strings.
    id_hash = F.when(F.isnotnull("id"), F.xxhash64("id"))
    daily_sketches = (
        history.filter(F.isnotnull("updated_date"))
        .groupBy(F.col("updated_date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(id_hash, precision).alias("sketch"),
        )
    )
    windowed_sketches = daily_sketches.withColumn(
        "updated_date", F.explode(date_range("day", F.date_add("day", window_days - 1)))
    )
    is_window_end = F.col("day") == F.col("updated_date")
    counts = windowed_sketches.groupBy("updated_date").agg(
        F.max(F.when(is_window_end, F.col("rows"))).alias("row_count"),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
            "day_assets"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_assets"),
    )
    return counts.filter(F.isnotnull("row_count"))


def daily_quantiles(
    history: DataFrame,
    metrics: Sequence[str] = ("current_price", "market_cap", "total_volume"),
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of each metric per date.

    Each result is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                F.col(metric).cast("double"), probabilities, accuracy
            ).alias("values"),
        )
        for metric in metrics
    )
    return (
        history.filter(F.isnotnull("updated_date"))
        .groupBy("updated_date")
        .agg(F.array(*summaries).alias("summaries"))
        .select("updated_date", F.inline("summaries"))
        .withColumns(
            {
                f"p{percentile}": F.get("values", i)
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("values")
    )


def frequent_names(
    history: DataFrame, min_support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find each week's frequent names with an approximate top-k sketch.

    Every name in at least `min_support` of the rows is returned, and none below
    `min_support - 2 * error`. Counts are off by at most `error` times the week's row count.
    """
    threshold = min_support - error
    # The count error is below 3.5 * rows / sketch size, and at most 1 / threshold names qualify.
    top_k = F.call_function(
        "approx_top_k",
        F.col("name"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(math.ceil(4 / error)),
    )
    weekly_top_names = (
        history.filter("name IS NOT NULL AND updated_date IS NOT NULL")
        .groupBy(week_start("updated_date").alias("week_start"))
        .agg(F.count("*").alias("week_rows"), top_k.alias("top"))
    )
    return (
        weekly_top_names.select("*", F.inline("top").alias("name", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("week_rows") * threshold)
        .select("week_start", "name", "week_rows", "estimated_rows")
    )


def cap_percentiles(
    history: DataFrame, key_col: str = "name", num_quantiles: int = 400
) -> DataFrame:
    """Estimate, for each asset, the fraction of assets with a higher mean market cap.

    Approximate quantiles avoid a global sort. The error is at most `1.5 / num_quantiles`.
    """
    avg_caps = materialize(
        history.groupBy(key_col).agg(F.avg("market_cap").alias("avg_market_cap"))
    )
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    quantiles = sorted(
        avg_caps.approxQuantile("avg_market_cap", probabilities, 0.1 / num_quantiles)
    ) or [0.0]
    share_above = 1 - count_at_most(quantiles, "avg_market_cap") / len(quantiles)
    return avg_caps.withColumn("share_above", share_above)
