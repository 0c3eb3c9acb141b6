"""Composite leaderboard: rank assets on three measures, then by the weighted sum of those ranks.

All assets are ranked on their available measures. Assets with a null key or volume ratio are
filtered out only afterwards, so they still occupy positions in the per-measure rankings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.ranking import Rank, Ranker
from quotemill.rankings.measures import compute_asset_measures
from quotemill.rankings.scoring import (
    DEFAULT_SCORING,
    RANK_COLUMN_BY_MEASURE,
    Scoring,
    weighted_score,
)
from quotemill.sources.scratch import materialize

SCORE_COLUMN = "top_performing_score"
FINAL_RANK = Rank("top_performing_rank", SCORE_COLUMN, descending=False)

# Columns of the published tables, excluding the key column.
RANKING_COLUMNS = {
    "avg_market_cap": ("avg_market_cap", "avg_market_cap_rank"),
    "average_price": ("average_price", "avg_price_rank"),
    "vol_market_ratio": ("vol_market_ratio", "total_volume", "vol_market_rank"),
}
LEADERBOARD_COLUMNS = (
    "avg_market_cap",
    "avg_market_cap_rank",
    "average_price",
    "avg_price_rank",
    "total_volume",
    "vol_market_ratio",
    "vol_market_rank",
    SCORE_COLUMN,
    FINAL_RANK.name,
)


class Leaderboard:
    """Rankings over a DataFrame of measures with one row per key (and `within` group).

    `ranked` contains all input rows with a rank for each measure. Measures are computed once, at
    construction; set `reused` to compute `ranked` only once as well. The volume at the peak ratio
    is more expensive to compute than the other columns, and is omitted unless `with_volume` is set.
    """

    def __init__(
        self,
        measures: DataFrame,
        key: str = "name",
        scoring: Scoring = DEFAULT_SCORING,
        *,
        within: Sequence[str] = (),
        with_volume: bool = False,
        reused: bool = False,
    ):
        self._key = key
        self._scoring = scoring
        self._within = within
        volume_columns = ["total_volume"] if with_volume else []
        self._ranker = Ranker.of(
            measures.select(*within, key, *RANK_COLUMN_BY_MEASURE, *volume_columns),
            within,
        )
        ranked_df = self._ranker.with_ranks(
            *(_get_rank_spec(measure, scoring) for measure in RANK_COLUMN_BY_MEASURE)
        )
        self.ranked = (
            materialize(ranked_df) if reused and not self._ranker.fits else ranked_df
        )

    @classmethod
    def of(
        cls,
        history: DataFrame,
        key: str = "name",
        scoring: Scoring = DEFAULT_SCORING,
        **options,
    ) -> "Leaderboard":
        """Build a leaderboard from a single scan of validated observations."""
        return cls(
            compute_asset_measures(history, key, scoring), key, scoring, **options
        )

    def ranking(self, measure: str) -> DataFrame:
        """Return the ranking for `measure`, excluding assets where it is missing."""
        return self.ranked.select(self._key, *RANKING_COLUMNS[measure]).dropna(
            subset=measure
        )

    def scored(self) -> DataFrame:
        """Score the assets that have a key and all three measures; lower is better."""
        eligible_df = self.ranked.dropna(subset=[self._key, *RANK_COLUMN_BY_MEASURE])
        return eligible_df.withColumn(
            SCORE_COLUMN, weighted_score(self._scoring.weights)
        )

    def standings(self) -> DataFrame:
        """Return the three ranks, score and final rank, best first unless `within` is set."""
        columns = [
            *self._within,
            self._key,
            *RANK_COLUMN_BY_MEASURE.values(),
            SCORE_COLUMN,
            FINAL_RANK.name,
        ]
        return self._final().select(*columns)

    def full(self) -> DataFrame:
        """Return the standings with their underlying measures. Requires `with_volume`."""
        return self._final().select(*self._within, self._key, *LEADERBOARD_COLUMNS)

    def top(self, k: int) -> DataFrame:
        """Return the top `k` assets, breaking ties at the cutoff by key.

        Any asset that outranks a top-k asset is also in the top k, so only these rows are ranked.
        """
        top_df = self.scored().orderBy(SCORE_COLUMN, self._key).limit(k)
        return top_df.select(
            F.row_number()
            .over(Window.orderBy(SCORE_COLUMN, self._key))
            .alias("list_position"),
            self._key,
            SCORE_COLUMN,
            F.rank().over(Window.orderBy(SCORE_COLUMN)).alias(FINAL_RANK.name),
        )

    def _final(self) -> DataFrame:
        return self._ranker.then(self.scored()).with_ranks(
            FINAL_RANK, ordered=not self._within
        )


def build_leaderboard(
    history: DataFrame, key: str = "name", scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Build the full leaderboard from `history`, sorted by final rank."""
    return Leaderboard.of(history, key, scoring, with_volume=True).full()


def rank_by_measure(
    history: DataFrame,
    measure: str,
    key: str = "name",
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Rank and sort the assets with a value for `measure`, without computing the other measures."""
    measure_df = compute_asset_measures(history, key, scoring).select(
        key, *RANKING_COLUMNS[measure][:-1]
    )
    ranker = Ranker.of(measure_df.dropna(subset=measure))
    return ranker.with_ranks(_get_rank_spec(measure, scoring), ordered=True)


def join_rankings(
    cap_ranks_df: DataFrame,
    price_ranks_df: DataFrame,
    ratio_ranks_df: DataFrame,
    key: str = "name",
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Join three stored per-measure rankings into a full leaderboard, e.g. to try other weights."""
    joined_df = cap_ranks_df.join(price_ranks_df, key).join(ratio_ranks_df, key)
    scored_df = joined_df.withColumn(SCORE_COLUMN, weighted_score(scoring.weights))
    return (
        Ranker.of(scored_df)
        .with_ranks(FINAL_RANK, ordered=True)
        .select(key, *LEADERBOARD_COLUMNS)
    )


def _get_rank_spec(measure: str, scoring: Scoring) -> Rank:
    return Rank(
        RANK_COLUMN_BY_MEASURE[measure],
        measure,
        descending=measure not in scoring.lowest_first,
    )
