"""Check that every query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from quotemill.catalog import all_queries
from quotemill.quality.validation import QualityGateError
from quotemill.sqltext import get_query_sql
from tests.messy import make_messy_tables
from tests.support import assert_matches_sql, write_data_dir

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# Queries that use a different plan when a group is too large for a single task.
SIZE_DEPENDENT = [
    "top_performing_assets",
    "current_market_cap_rank",
    "ratio_listing",
    "leaderboard_as_of",
    "recent_leaderboard_by_id",
    "weight_sensitivity",
    "pareto_assets",
    "leaderboard_backtest",
    "rank_movers",
    "market_concentration",
    "market_beta",
    "asset_name_versions",
    "asset_identity_groups",
    "trailing_24h_stats",
    "smoothed_prices",
    "price_outliers",
    "publish_analytics",
    "stream_price_alerts",
    "stream_feed_freshness",
]

# Jobs that must raise on empty input.
EMPTY_INPUT_ERRORS = {
    "latest_snapshot_scan": FileNotFoundError,
    "process_latest": FileNotFoundError,
    "daily_run": FileNotFoundError,
    "partitioned_append": QualityGateError,
    "partitioned_overwrite": QualityGateError,
    "validate_snapshots": QualityGateError,
    "process_backfill": QualityGateError,
    "raw_to_leaderboard": QualityGateError,
}


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(QUERIES[name], spark, data_root / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_tables(spark, messy_dir, name):
    assert_matches_sql(QUERIES[name], spark, messy_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            QUERIES[name](spark, empty_dir)
    else:
        rows = QUERIES[name](spark, empty_dir).collect()
        assert len(rows) == (1 if name in ("quality_counts", "latest_date") else 0)
