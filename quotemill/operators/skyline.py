"""Distributed skyline (Pareto front) of three measures, without an all-pairs comparison.

The first two axes are split into slabs of roughly equal row count, forming a grid. Any point that
dominates another is either in a higher cell on both axes, detected from each cell's maximum z, or
in the same slab, detected by sweeping each slab. The front may be as large as the input, as no
step needs to collect it in one place.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.search import literal_array, count_at_most
from quotemill.operators.skew import groups_fit_in_task
from quotemill.session import shuffle_partitions
from quotemill.sources.scratch import materialize

# Limits the grid to 513 x 513 cells, since it is collected and broadcast.
_MAX_CUTS = 256


def skyline(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the non-dominated rows.

    A row is dominated if another is at least as high on all three measures and higher on one.
    The measures must be doubles. Rows with a null or NaN measure are excluded.
    """
    x, y, z = measures
    valid_df = materialize(df.dropna(subset=[x, y, z]))
    if groups_fit_in_task(valid_df, []):
        return _drop_dominated(valid_df, [], measures)

    num_cuts = min(shuffle_partitions(df.sparkSession), _MAX_CUTS)
    probabilities = [i / (num_cuts + 1) for i in range(1, num_cuts + 1)]
    x_cuts, y_cuts = valid_df.approxQuantile([x, y], probabilities, 0.25 / num_cuts)
    binned_df = valid_df.select(
        x, y, z, _slab_index(x, x_cuts).alias("_x"), _slab_index(y, y_cuts).alias("_y")
    )
    cell_maxima = binned_df.groupBy("_x", "_y").agg(F.max(z).alias("peak")).toPandas()
    thresholds = df.sparkSession.createDataFrame(
        _dominance_thresholds(cell_maxima), "_x int, _y int, _bar double"
    )
    candidates = (
        binned_df.join(F.broadcast(thresholds), ["_x", "_y"])
        .where(F.col(z) >= F.col("_bar"))
        .drop("_bar")
        .distinct()
    )
    # Single-value slabs can be huge and are already pruned by the grid, so process them per cell.
    for axis, other_axis in (("_x", "_y"), ("_y", "_x")):
        subgroup = F.when(F.col(axis) % 2 == 1, F.col(other_axis)).otherwise(-1)
        candidates = _drop_dominated(
            candidates.withColumn("_piece", subgroup), [axis, "_piece"], measures
        )
    return valid_df.join(candidates, [x, y, z], "semi").select(*df.columns)


def _slab_index(value_col: str, cuts: list[float]) -> Column:
    """Return the ascending slab index: odd for values equal to a cut point, even otherwise."""
    cuts = sorted(set(cuts))
    cuts_at_or_below = count_at_most(cuts, value_col)
    is_cut_point = F.equal_null(
        F.get(literal_array(cuts, "double"), cuts_at_or_below - 1), value_col
    )
    return cuts_at_or_below * 2 - is_cut_point.cast("int")


def _dominance_thresholds(cell_maxima: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum z that a point needs to pass grid pruning, for each non-empty cell."""
    i = cell_maxima["_x"].to_numpy()
    j = cell_maxima["_y"].to_numpy()
    grid = np.full((i.max() + 2, j.max() + 2), np.nan)
    grid[i, j] = cell_maxima["peak"]
    suffix_max = np.fmax.accumulate(np.fmax.accumulate(grid[::-1, ::-1], 0), 1)[
        ::-1, ::-1
    ]

    # Points in a single-value slab tie on that axis, so being higher on the other is enough.
    x_tied, y_tied = i % 2, j % 2
    dominating_z = np.fmax(
        suffix_max[i + 1 - x_tied, j + 1], suffix_max[i + 1, j + 1 - y_tied]
    )
    threshold = np.where(
        np.isnan(dominating_z), -np.inf, np.nextafter(dominating_z, np.inf)
    )
    threshold = np.where(
        x_tied & y_tied, np.maximum(threshold, cell_maxima["peak"]), threshold
    )
    return cell_maxima[["_x", "_y"]].assign(_bar=threshold)[dominating_z != np.inf]


def _drop_dominated(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Drop points that are dominated by another point in the same group."""

    def compute_local_skyline(group):
        group = group.sort_by([(measure, "descending") for measure in measures])
        # 2D Pareto front of the points seen so far, ordered by ascending y and descending z.
        front_y, front_neg_z = [], []
        keep_mask, last_kept = [], None
        for x, y, z in zip(*(group[measure].to_pylist() for measure in measures)):
            index = bisect_left(front_y, y)
            if index == len(front_y) or front_neg_z[index] > -z:
                dominated = slice(
                    bisect_left(front_neg_z, -z), bisect_right(front_y, y)
                )
                front_y[dominated], front_neg_z[dominated] = [y], [-z]
                last_kept = (x, y, z)
            keep_mask.append((x, y, z) == last_kept)
        return group.filter(keep_mask)

    return points.groupBy(*keys).applyInArrow(compute_local_skyline, points.schema)
