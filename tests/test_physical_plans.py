"""Test the physical plan properties that the queries rely on to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from quotemill.catalog import all_queries
from quotemill.operators.matching import build_time_range_filter
from quotemill.rankings import measures, observations
from quotemill.sources import tables
from quotemill.sources.sandbox import Sandbox


def get_physical_plan(df) -> str:
    """Execute the query and return its final physical plan, including full scan details."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    plan = output.getvalue()
    return re.sub(r"\+- == Initial Plan ==.*?\n\n", "", plan, flags=re.DOTALL)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_latest_date_query_uses_partition_pruning(spark, data_dir):
    history_df = Sandbox.of(spark, data_dir).restore_history().read()
    plan = get_physical_plan(observations.get_current_observations(history_df))
    assert re.search(r"PartitionFilters: .*updated_date.*[Ss]ubquery", plan)


def test_asset_measures_use_single_pruned_scan_and_partial_aggregation(spark, data_dir):
    plan = get_physical_plan(
        measures.compute_asset_measures(tables.history(spark, data_dir))
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<name:string,current_price:double,market_cap:bigint,total_volume:double>"
    ]
    assert "partial_sum" in plan


def test_time_range_filter_is_pushed_down(spark, data_dir):
    history_df = tables.history(spark, data_dir)
    predicate = build_time_range_filter(
        observations.filter_recent_days(history_df, 2), "last_updated"
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(last_updated",
        get_physical_plan(history_df.filter(predicate)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_performing_assets",
        "avg_price_rank",
        "current_price_rank",
        "ratio_listing",
        "rank_movers",
        "market_concentration",
        "trailing_24h_stats",
    ],
)
def test_large_groups_stay_distributed_and_in_jvm(spark, data_dir, split_groups, name):
    plan = get_physical_plan(all_queries()[name](spark, data_dir))
    assert not re.search(r"SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)


@pytest.mark.parametrize("name", ["daily_gainers_losers", "capped_index_weights"])
def test_top_n_per_date_is_limited_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(all_queries()[name](spark, data_dir)),
    )
