"""Factor models that separate market-wide effects from asset-specific effects."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import clip
from quotemill.functions.series import array_mean, mean_center
from quotemill.operators import matrix
from quotemill.operators.components import connected_components
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import compute_daily_returns


def market_factors(
    history: DataFrame, num_factors: int = 3, clip_limit: float = 0.5
) -> DataFrame:
    """Extract the `num_factors` common factors that best explain daily asset returns.

    The factors are the leading right singular vectors of the asset-by-date return matrix. Returns
    are clipped at `clip_limit` to guard against bad ticks, and missing returns are treated as zero.
    """
    entries = materialize(
        compute_daily_returns(history).select(
            "id",
            F.unix_date("updated_date").alias("day"),
            clip("log_return", -clip_limit, clip_limit).alias("value"),
        )
    )
    days = matrix.columns_of(entries, "day")
    factor_rows = []
    if days:
        return_matrix = materialize(
            matrix.to_matrix(entries, "id", "day", "value", days)
        )
        eigenvalues, axes = matrix.principal_axes(return_matrix, len(days), num_factors)
        (sum_of_squares,) = entries.select(F.sum(F.col("value") ** 2)).first()
        factor_rows = [
            (factor, day, loading, eigenvalue / sum_of_squares)
            for factor, (eigenvalue, axis) in enumerate(zip(eigenvalues, axes), start=1)
            for day, loading in zip(days, axis)
        ]
    factors = history.sparkSession.createDataFrame(
        pd.DataFrame(
            factor_rows,
            columns=["factor", "updated_date", "loading", "explained_share"],
        ),
        "factor int, updated_date int, loading double, explained_share double",
    )
    return factors.withColumn("updated_date", F.date_from_unix_date("updated_date"))


def coverage_adjusted_caps(history: DataFrame) -> DataFrame:
    """Return each asset's geometric mean market cap, before and after removing date effects.

    Log market cap is fitted by least squares with asset and date fixed effects. Eliminating the
    asset effects leaves one equation per date.
    """
    entries = materialize(
        history.where("id IS NOT NULL AND updated_date IS NOT NULL AND market_cap > 0")
        .groupBy("id", F.unix_date("updated_date").alias("day"))
        .agg(F.log(F.avg("market_cap")).alias("value"))
    )
    days = matrix.columns_of(entries, "day") or [0]
    day_count = F.array_size("slots")
    # Each row is an indicator vector of an asset's observed dates, normalized to unit length.
    incidence = materialize(
        matrix.to_matrix(entries, "id", "day", "value", days)
        .withColumnRenamed("values", "log_caps")
        .withColumn("values", F.array_repeat(1 / F.sqrt(day_count), day_count))
    )
    deviations = incidence.select(
        F.inline(F.arrays_zip("slots", mean_center("log_caps").alias("off")))
    )
    date_stats = deviations.groupBy("slots").agg(F.count("*"), F.sum("off")).collect()
    _, asset_counts, deviation_sums = np.array(sorted(date_stats) or [(0, 1, 0.0)]).T
    date_effects = _solve_date_effects(incidence, asset_counts, deviation_sums)
    mean_log_cap = array_mean("log_caps")
    return incidence.select(
        "id",
        day_count.cast("bigint").alias("day_count"),
        F.exp(mean_log_cap).alias("plain_cap"),
        F.exp(mean_log_cap - matrix.dot(date_effects) / F.sqrt(day_count)).alias(
            "adjusted_cap"
        ),
    )


def _solve_date_effects(
    incidence: DataFrame, asset_counts: np.ndarray, deviation_sums: np.ndarray
) -> np.ndarray:
    """Solve for the date effects, constrained to zero mean in each connected component of dates."""
    edges = incidence.select(F.explode("slots"), F.col("slots")[0]).distinct()
    component_ids = np.arange(len(asset_counts))
    for date_index, root in connected_components(edges).collect():
        component_ids[date_index] = root
    component_sizes = np.bincount(component_ids)[component_ids, None]

    def matmul(block: np.ndarray) -> np.ndarray:
        component_means = np.zeros(block.shape)
        np.add.at(component_means, component_ids, block / component_sizes)
        return (
            asset_counts[:, None] * block
            - matrix.gram_times(incidence, block)
            + component_means[component_ids]
        )

    return matrix.solve(matmul, deviation_sums, asset_counts)
