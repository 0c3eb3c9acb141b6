import pytest

from quotemill.rankings import leaderboard, queries, studies
from quotemill.rankings.leaderboard import Leaderboard
from quotemill.rankings.scoring import Scoring
from tests.support import (
    assert_same_rows,
    make_history_df,
    make_observation,
    collect_tuples,
)


def test_default_weights_produce_expected_scores(spark):
    # (market cap rank, price rank, ratio rank, expected score with the default weights)
    cases = [
        (2, 4, 27, 8),
        (1, 1, 52, 11),
        (7, 13, 26, 13),
        (35, 3, 8, 17),
        (37, 2, 11, 18),
    ]
    rankings = [
        spark.createDataFrame(
            [(str(row), *[0.0] * (len(columns) - 1), row[i]) for row in cases],
            ["name", *columns],
        )
        for i, columns in enumerate(leaderboard.RANKING_COLUMNS.values())
    ]
    leaderboard_df = leaderboard.join_rankings(*rankings)
    expected = [(row[3], rank) for rank, row in enumerate(cases, start=1)]
    assert (
        collect_tuples(leaderboard_df, "top_performing_score", "top_performing_rank")
        == expected
    )


def test_rounds_before_ranking(spark):
    history_df = make_history_df(
        spark,
        [make_observation("a", price=0.0001), make_observation("b", price=0.0004)],
    )

    def get_ranks(scoring):
        ranked_df = leaderboard.rank_by_measure(
            history_df, "average_price", "id", scoring
        )
        return collect_tuples(ranked_df, "id", "avg_price_rank")

    assert_same_rows(get_ranks(Scoring()), [("a", 1), ("b", 1)])
    assert get_ranks(Scoring(price_places=4)) == [("b", 1), ("a", 2)]


def test_weights_and_sort_directions_are_configurable(spark, either_group_size):
    rows = [
        make_observation("calm", total_volume=1.0),
        make_observation("wild", total_volume=900.0),
    ]
    history_df = make_history_df(spark, rows)

    def get_top_id(**scoring_kwargs):
        scoring = Scoring(weights=(0, 0, 1), **scoring_kwargs)
        return Leaderboard.of(history_df, "id", scoring).top(1).first().id

    assert (get_top_id(), get_top_id(lowest_first=("vol_market_ratio",))) == (
        "wild",
        "calm",
    )


def test_top_k_breaks_ties_at_cutoff_by_key(spark):
    history_df = make_history_df(spark, [make_observation(asset) for asset in "cab"])
    assert collect_tuples(Leaderboard.of(history_df).top(2)) == [
        (1, "A", 1, 1),
        (2, "B", 1, 1),
    ]


def test_weight_sensitivity_supports_off_grid_weights(spark):
    rows = [
        make_observation("big", market_cap=2000, total_volume=20.0),
        make_observation("dear", price=2.0),
    ]
    scoring = Scoring(weights=(0.1, 0.9, 0))
    result = studies.weight_sensitivity(make_history_df(spark, rows), 1, "id", scoring)
    assert_same_rows(result, [("big", 2, 1, 2, 4 / 3), ("dear", 1, 1, 2, 4 / 3)])


@pytest.mark.parametrize(
    "choices", [{"weights": (1.0,)}, {"lowest_first": ("height",)}]
)
def test_rejects_invalid_scoring_config(choices):
    with pytest.raises(ValueError):
        Scoring(**choices)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.top_performing_assets, "top_performing_rank", False),
        (queries.current_market_cap_rank, "market_cap", True),
        (queries.ratio_listing, "vol_market_ratio", True),
    ],
)
def test_listings_are_sorted(
    spark, data_root, either_group_size, query, column, descending
):
    values = [row[column] for row in query(spark, str(data_root / "sf0.01")).collect()]
    assert values == sorted(values, reverse=descending)
