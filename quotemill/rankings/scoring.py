"""Scoring configuration for the composite leaderboard."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each asset measure to its rank column.
RANK_COLUMN_BY_MEASURE = {
    "avg_market_cap": "avg_market_cap_rank",
    "average_price": "avg_price_rank",
    "vol_market_ratio": "vol_market_rank",
}


@dataclass(frozen=True)
class Scoring:
    """Weights, sort directions and rounding for the three measures.

    `weights` apply to the ranks of market cap, price and volume ratio, in that order. Measures are
    ranked in descending order unless listed in `lowest_first`. They are rounded before ranking, so
    the number of decimal places determines which values tie.
    """

    weights: tuple[float, float, float] = (0.4, 0.4, 0.2)
    lowest_first: tuple[str, ...] = ()
    price_places: int = 3
    ratio_places: int = 5

    def __post_init__(self):
        if len(self.weights) != len(RANK_COLUMN_BY_MEASURE):
            raise ValueError(
                f"expected one weight for each of {list(RANK_COLUMN_BY_MEASURE)}"
            )
        if unknown := set(self.lowest_first) - set(RANK_COLUMN_BY_MEASURE):
            raise ValueError(
                f"unknown measures {sorted(unknown)}; choose from {list(RANK_COLUMN_BY_MEASURE)}"
            )


DEFAULT_SCORING = Scoring()


def weighted_score(weights) -> Column:
    """Return the weighted sum of the three ranks, rounded to a whole number.

    Weights may be numbers or columns.
    """
    cap, price, ratio = (
        F.col(rank) * weight
        for rank, weight in zip(RANK_COLUMN_BY_MEASURE.values(), weights)
    )
    return F.round(cap + price + ratio).cast("double")
