"""Query tests on small tables, with hand-computed results covering boundary conditions."""

import math
from datetime import date, timedelta

import pytest

from quotemill import schema
from quotemill.catalog import all_queries
from quotemill.sources import reports, tables
from tests.support import (
    assert_same_rows,
    make_observation,
    make_record,
    collect_tuples,
    parse_utc,
    write_data_dir,
)

MONDAY = parse_utc("2024-01-01T00:00")
LN2 = math.log(2)


def d(day_offset: int) -> date:
    return MONDAY.date() + timedelta(days=day_offset)


def h(hours: float):
    return MONDAY + timedelta(hours=hours)


def make_daily_closes(asset, prices, **fields) -> list[dict]:
    """Build one observation per day at noon, starting on MONDAY; a None price skips that day."""
    closes = (
        (h(24 * n + 12), price) for n, price in enumerate(prices) if price is not None
    )
    return [
        make_observation(asset, timestamp, price, **fields)
        for timestamp, price in closes
    ]


def caps(day_offset: int, **caps_by_asset: int) -> list[dict]:
    return [
        make_observation(asset, h(24 * day_offset), market_cap=cap)
        for asset, cap in caps_by_asset.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, history=(), snapshots=(), log=()):
        inputs = {
            "market_history": history,
            "market_snapshots": snapshots,
            "fetch_log": log,
        }
        return all_queries()[name](spark, write_data_dir(tmp_path, **inputs))

    return run_query


def test_closes_are_forward_filled_over_missing_days(run):
    history = make_daily_closes("a", [2, None, 0, 5]) + [
        make_observation("a", h(12), 3),
        make_observation("a", h(1), 9),
    ]
    expected = [("a", d(n), 3.0, 1000, n) for n in range(3)] + [
        ("a", d(3), 5.0, 1000, 0)
    ]
    assert_same_rows(run("daily_closes_filled", history), expected)


def test_weekly_candles_start_at_monday_midnight(run):
    quotes = [(-0.001, 7), (0, 2), (0, 3), (5, 1), (167.999, 4)]
    result = run(
        "weekly_candles",
        [make_observation("a", h(hours), price) for hours, price in quotes],
    )
    expected = [("a", d(-7), 7.0, 7.0, 7.0, 7.0, 1), ("a", d(0), 3.0, 4.0, 1.0, 4.0, 3)]
    assert_same_rows(result, expected)


def test_quote_exactly_24h_old_is_baseline_but_outside_trailing_window(
    run, either_group_size
):
    quotes = [(0, 10), (1, 40), (24, 20), (72, 5), (121, 6)]
    expected = [
        ("a", h(0), 10.0, 10.0, 10.0, 1, None, None),
        ("a", h(1), 40.0, 40.0, 10.0, 2, None, None),
        ("a", h(24), 20.0, 40.0, 20.0, 2, 10.0, 100.0),
        ("a", h(72), 5.0, 5.0, 5.0, 1, 20.0, -75.0),
        ("a", h(121), 6.0, 6.0, 6.0, 1, None, None),
    ]
    history = [make_observation("a", h(hours), price) for hours, price in quotes]
    assert_same_rows(run("trailing_24h_stats", history), expected)


def test_smoothing_has_one_day_half_life(run):
    expected = [("a", d(0), 8.0, 8.0), ("a", d(1), 16.0, 12.0), ("a", d(3), 4.0, 6.0)]
    assert_same_rows(
        run("smoothed_prices", make_daily_closes("a", [8, 16, None, 4])), expected
    )


def test_outliers_require_over_fourfold_deviation_and_five_rows_per_week(run):
    history = make_daily_closes("a", [4, 4, 4, 16, 17, 1, 0]) + make_daily_closes(
        "few", [1, 1, 1, 99]
    )
    expected = [("a", d(4), h(108), 17.0, 4.0), ("a", d(6), h(156), 0.0, 4.0)]
    assert_same_rows(run("price_outliers", history), expected)


def test_moving_averages_require_four_and_fourteen_closes(run):
    expected = [("a", d(n), 1.0, None, None, None, False) for n in range(3)]
    expected += [("a", d(n), 1.0, 1.0, None, None, False) for n in range(3, 13)]
    expected += [("a", d(13), 1.0, 1.0, 1.0, "flat", False)]
    expected += [("a", d(15), 16.0, 3.5, 2.0, "up", True)]
    assert_same_rows(
        run("moving_average_signals", make_daily_closes("a", [1] * 14 + [None, 16])),
        expected,
    )


def test_risk_profile_skips_gaps_and_reports_first_trough_date(run):
    history = make_daily_closes("a", [2, 4, 2, None, 1, None, 1]) + make_daily_closes(
        "rising", [1, 2]
    )
    expected = [
        ("a", 2, LN2 * 2**0.5, -LN2, 0.75, d(4)),
        ("rising", 1, None, LN2, 0.0, d(0)),
    ]
    assert_same_rows(run("asset_risk_profile", history), expected)


def test_volume_spike_requires_five_times_median_and_seven_prior_closes(run):
    volumes = {"a": [0, 1, 2, 2, 2, 3, 50, 10], "just short": [2] * 7 + [9.99]}
    history = [
        make_observation(asset, h(24 * n), total_volume=volume)
        for asset, series in volumes.items()
        for n, volume in enumerate(series)
    ]
    assert_same_rows(run("volume_spikes", history), [("a", d(7), 10.0, 2.0, 5.0)])


def test_frozen_price_periods_span_gaps_and_require_three_closes(run):
    result = run(
        "frozen_price_spells", make_daily_closes("a", [1, 1, None, 1, 2, 2, 1, 1, 1])
    )
    assert_same_rows(
        result, [("a", d(0), d(3), 3, 1.0, False), ("a", d(6), d(8), 3, 1.0, True)]
    )


def test_top_ten_gainers_break_ties_by_id(run):
    history = [
        row for asset in "kjihgfedcba" for row in make_daily_closes(asset, [1, 2])
    ]
    history += (
        make_daily_closes("down", [4, 1])
        + make_daily_closes("same", [1, 1])
        + make_daily_closes("new", [None, 9])
    )
    expected = [
        (d(1), "gainer", rank, asset, 1.0, 2.0, 1.0)
        for rank, asset in enumerate("abcdefghij", 1)
    ]
    expected += [(d(1), "loser", 1, "down", 4.0, 1.0, -0.75)]
    assert_same_rows(run("daily_gainers_losers", history), expected)


def test_days_are_weighted_equally_regardless_of_row_count(run):
    history = make_daily_closes("a", [1], market_cap=100) * 3 + make_daily_closes(
        "a", [None, 5], market_cap=500
    )
    result = run("day_weighted_averages", [*history, make_observation("a", None)])
    assert_same_rows(result, [("A", 4, 2, 300.0, 3.0, 200.0, 2.0)])


def test_rank_changes_require_previous_calendar_day(run):
    history = caps(0, a=50, b=50, c=20) + caps(1, a=50, c=60) + caps(3, a=50)
    expected = [
        ("a", d(0), 50, 1, None, None),
        ("b", d(0), 50, 1, None, None),
        ("c", d(0), 20, 3, None, None),
        ("a", d(1), 50, 2, 1, -1),
        ("c", d(1), 60, 1, 3, 2),
        ("a", d(3), 50, 1, None, None),
    ]
    assert_same_rows(run("rank_movers", history), expected)


def test_market_concentration(run):
    history = caps(0, a=60, b=20, c=20, none=0) + caps(1, a=70)
    history += caps(2, **dict.fromkeys("abcdefghijklmnop", 25))
    expected = [
        (d(0), 3, 100, 0.6, 1.0, 0.44, 80 / 300),
        (d(1), 1, 70, 1.0, 1.0, 1.0, 0.0),
        (d(2), 16, 400, 1 / 16, 10 / 16, 1 / 16, 0.0),
    ]
    assert_same_rows(run("market_concentration", history), expected)


def test_cap_tier_boundaries_are_powers_of_ten(run):
    history = [
        make_observation("a", h(0), market_cap=999, total_volume=0),
        *caps(30, a=1000),
    ]
    expected = [
        ("month_tier", d(0), 3, 1, 1, 0.0, 1),
        ("month_tier", d(0), 4, 1, 1, 0.01, 0),
        ("month", d(0), None, 2, 1, 0.005, 1),
        ("tier", None, 3, 1, 1, 0.0, 1),
        ("tier", None, 4, 1, 1, 0.01, 0),
        ("all", None, None, 2, 1, 0.005, 1),
    ]
    assert_same_rows(run("cap_tier_rollup", history), expected)


def test_index_is_weighted_by_previous_market_caps_across_gaps(run):
    history = make_daily_closes("a", [1], market_cap=300) + make_daily_closes(
        "b", [2], market_cap=100
    )
    history += [
        make_observation(asset, h(60), price) for asset, price in zip("abc", [2, 1, 9])
    ]
    expected = [(d(0), 0, 0.0, 100.0), (d(2), 2, 0.625, 162.5)]
    assert_same_rows(run("cap_weighted_index", history), expected)


def test_capping_one_weight_can_push_the_next_over_the_cap(run):
    small_caps = dict.fromkeys("abcdefghij", 20)
    history = caps(0, giant=750, large=50, **small_caps) + caps(1, a=75, b=25)
    expected = [(d(0), "giant", 0.75, 0.1), (d(0), "large", 0.05, 0.1)]
    expected += [(d(0), asset, 0.02, 0.08) for asset in small_caps]
    expected += [(d(1), "a", 0.75, 0.5), (d(1), "b", 0.25, 0.5)]
    assert_same_rows(run("capped_index_weights", history), expected)


def test_beta_is_measured_against_the_median_return(run):
    history = make_daily_closes("flat", [1] * 11) + make_daily_closes(
        "market", [1, 2] * 5 + [1]
    )
    history += make_daily_closes("double", [1, 4] * 5 + [1]) + make_daily_closes(
        "short", [1, 2] * 5
    )
    expected = [("flat", 10, 0.0, 0.0, None), ("market", 10, 1.0, 0.0, 1.0)]
    assert_same_rows(
        run("market_beta", history), [*expected, ("double", 10, 2.0, 0.0, 1.0)]
    )


def test_correlations_require_ten_overlapping_returns(run):
    history = make_daily_closes("a", [1, 2] * 5 + [1]) + make_daily_closes(
        "b", [3, 1] * 6
    )
    history += make_daily_closes("flat", [1] * 12) + make_daily_closes(
        "short", [1, 2] * 5
    )
    expected = [("a", "b", 10, -1.0), ("a", "flat", 10, None), ("b", "flat", 11, None)]
    assert_same_rows(run("top_asset_correlations", history), expected)


def test_coverage_gaps_count_outage_days_and_flag_open_gaps(run):
    history = make_daily_closes("a", [1, None, None, 1]) + make_daily_closes(
        "b", [None, 1]
    )
    expected = [("a", d(1), d(2), 2, 1, False), ("b", d(2), d(3), 2, 1, True)]
    assert_same_rows(run("coverage_gaps", history), expected)


def test_reverting_to_earlier_name_creates_new_version(run):
    names = [(0, "X"), (1, "X"), (2, "X"), (2, "x"), (3, None), (99, "X")]
    expected = [
        ("a", 1, "X", h(0), h(2), False),
        ("a", 2, "x", h(2), h(99), False),
        ("a", 3, "X", h(99), None, True),
    ]
    history = [make_observation("a", h(hours), name=name) for hours, name in names]
    assert_same_rows(run("asset_name_versions", history), expected)


def test_name_collisions_break_ties_by_smallest_id(run):
    asset_caps = [("b", 100), ("b", 300), ("a", 200), ("c", 40), (None, 999)]
    history = [
        make_observation(asset, name="X", market_cap=cap) for asset, cap in asset_caps
    ]
    result = run("name_collisions", [*history, make_observation("d", name="x")])
    assert_same_rows(result, [("X", 3, 4, 160.0, "a", 200.0)])


def test_identity_groups_link_transitively_by_name_or_symbol_without_cross_matching(
    run,
):
    labels = [("a", " É ", "p"), ("b", "é", "Q"), ("c", "", "q")]
    labels += [("d", "q", None), ("e", " ", None)]
    records = [
        make_record(asset, name=name, symbol=symbol) for asset, name, symbol in labels
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert_same_rows(run("asset_identity_groups", snapshots=records), expected)


def test_as_of_leaderboard_excludes_future_data(run):
    history = make_daily_closes("a", [2], market_cap=200) + make_daily_closes(
        "b", [1], market_cap=100
    )
    history += make_daily_closes("b", [None, 9], market_cap=900)
    expected = [
        (d(0), "A", 1, 1, 2, 1.0, 1),
        (d(0), "B", 2, 2, 1, 2.0, 2),
        (d(1), "A", 2, 2, 2, 2.0, 2),
        (d(1), "B", 1, 1, 1, 1.0, 1),
    ]
    assert_same_rows(run("leaderboard_as_of", history), expected)


def test_backtest_ranks_as_of_two_weeks_before_latest_date(run):
    history = make_daily_closes("a", [4, *[None] * 13, 5]) + make_daily_closes(
        "b", [1], market_cap=100
    )
    result = run(
        "leaderboard_backtest", history + make_daily_closes("too new", [None, 99])
    )
    assert_same_rows(result, [(1, 1, 1, 0.25, 0.25), (6, 1, 0, None, None)])


def test_column_profile_distinguishes_null_nan_zero_and_negative(run):
    records = [
        make_record(price=price) for price in (None, math.nan, -0.0, -math.inf, -1, 7)
    ]
    profile_df = run("column_profile", snapshots=records)
    assert profile_df.count() == 18
    expected = [(date(2024, 3, 1), "current_price", 6, 1, 1, 1, 2, -1.0, 7.0, 2.0)]
    assert_same_rows(profile_df.filter("column_name = 'current_price'"), expected)


def test_lateness_uses_record_date_without_timezone_conversion(run):
    records = [
        make_record(asset, "2024-02-29T23:00:00-08:00") for asset in ("a", "a", None)
    ]
    records += [
        make_record(at="2024-03-02T00:00:00Z"),
        make_record(at="junk", source_file="untimed.json"),
    ]
    fetch_date = date(2024, 3, 1)
    expected = [
        (fetch_date, date(2024, 2, 29), 1, 3, 1),
        (fetch_date, date(2024, 3, 2), -1, 1, 1),
    ]
    expected += [(None, None, None, 1, 1)]
    assert_same_rows(run("late_record_report", snapshots=records), expected)


def test_cross_field_rules_at_boundary_values(run):
    at_limit = make_observation(
        "a", h(0), 101, low_24h=101, high_24h=101, ath=101, total_supply=10
    )
    over_limit = make_observation(
        "b", h(0), 102, low_24h=1, high_24h=101, ath=math.nan, total_supply=9
    )
    expected = [
        (d(0), "cap_mismatch", 3, 2, 1),
        (d(0), "price_outside_range", 3, 2, 1),
        (d(0), "price_above_ath", 1, 0, 0),
        (d(0), "supply_above_total", 3, 2, 1),
    ]
    assert_same_rows(
        run("cross_field_audit", [at_limit, over_limit, over_limit]), expected
    )


def test_reconciliation_assigns_outcome_to_every_fetch_and_file(run):
    fetches = [
        (1, 200, "x"),
        (1, 200, "x"),
        (2, 500, "x"),
        (3, 200, "lost"),
        (4, None, None),
    ]
    log = [
        {
            "fetch_id": n,
            "feed": "f",
            "requested_at": h(n),
            "status_code": code,
            "source_file": file,
        }
        for n, code, file in fetches
    ]
    expected = [
        (1, "x", "f", 2, "loaded"),
        (2, "x", "f", 2, "failed"),
        (3, "lost", "f", 0, "missing"),
        (4, None, "f", 0, "failed"),
        (None, "y", None, 1, "unlogged"),
    ]
    records = [make_record(source_file=file) for file in "xxy"]
    assert_same_rows(run("fetch_reconciliation", snapshots=records, log=log), expected)


def test_backfill_deduplicates_across_files_and_ignores_per_file_quality_gates(run):
    records = [make_record(source_file="1"), make_record(source_file="2")]
    records += [
        make_record(source_file="2", market_cap=400),
        make_record("b", source_file="3"),
    ]
    records += [make_record(asset, price=-1, source_file="3") for asset in "cdefghijk"]
    expected = [("A", 2, 3, 700.0, 800.0), ("B", 1, 0, 1000.0, None)]
    assert_same_rows(run("backfill_incremental_diff", snapshots=records), expected)


@pytest.mark.parametrize(
    "name", ["avg_market_cap_rank", "avg_price_rank", "daily_total_market_cap"]
)
def test_query_registers_price_temp_view(spark, run, name):
    spark.catalog.dropTempView(tables.PRICE_VIEW)
    run(name, make_daily_closes("a", [2]))
    view_df = spark.sql("SELECT * FROM asset_prices")
    assert view_df.columns == [
        "name",
        "current_price",
        "market_cap",
        "total_volume",
        "updated_date",
    ]
    assert collect_tuples(view_df) == [("A", 2.0, 1000, 10.0, d(0))]


def test_daily_totals_are_sorted_by_date_descending(run):
    history = (
        caps(1, a=20) * 2
        + [make_observation(None, None)]
        + caps(5, a=30)
        + caps(0, a=50)
    )
    expected = [(d(5), 30), (d(1), 40), (d(0), 50), (None, 1000)]
    assert collect_tuples(run("daily_total_market_cap", history)) == expected


def test_quarantine_stores_all_columns_and_first_rejection_reason(spark, run):
    records = [
        make_record("fine", at=None),
        make_record("time", at="junk", price=None, symbol="kept"),
        make_record("missing", price=-1, total_supply=math.nan),
        make_record("negative", total_volume=-1, total_supply=-1),
        make_record("volume", total_volume=1000),
    ]
    run("rejected_records", snapshots=records)
    quarantine_df = reports.latest(
        spark, reports.get_report_folder(spark, "rejected_records"), "quarantine"
    )
    assert quarantine_df.columns == [*schema.SNAPSHOTS.names, "reason", "failed_column"]
    expected = [
        ("time", "kept", "bad_time", "last_updated"),
        ("missing", None, "missing_value", "total_supply"),
        ("negative", None, "negative_value", "total_volume"),
        ("volume", None, "volume_not_below_cap", "total_volume"),
    ]
    assert_same_rows(
        quarantine_df.select("id", "symbol", "reason", "failed_column"), expected
    )


def test_selected_level_columns_are_reported(spark, run):
    result = run("filter_numeric_auto")
    folder = reports.get_report_folder(spark, "filter_numeric_auto")
    selected_columns = [
        name
        for (name,) in collect_tuples(reports.latest(spark, folder, "level_columns"))
    ]
    assert len(selected_columns) == 12 and selected_columns == result.columns[3:]
