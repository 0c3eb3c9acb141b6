"""Test validation and ranking on twelve records with hand-computed expected results."""

import logging
import math

import pytest

from quotemill.market.coverage import daily_totals
from quotemill.quality import prepare, rules, validation
from quotemill.rankings import leaderboard, observations
from quotemill.schema import HISTORY, SNAPSHOTS
from quotemill.sources import reports
from tests.support import (
    assert_same_rows,
    day,
    make_record,
    make_records_df,
    collect_tuples,
    parse_utc,
)


def make_quote(
    asset, name, day_hour, price, market_cap, volume, sparkline, **overrides
):
    fields = {
        "name": name,
        "market_cap": market_cap,
        "total_volume": volume,
        **overrides,
    }
    return make_record(asset, f"2024-03-{day_hour}:00:00Z", price, sparkline, **fields)


RECORDS = [
    make_quote("a", "Alpha", "01T10", 100, 1000, 100, [1, 2, 6]),
    make_quote("a", "Alpha", "01T11", 100, 1000, 100, [1, 2, 6]),
    make_quote("a", "Alpha", "02T10", 110, 1200, 120, [2, 4]),
    make_quote("b", "Beta", "01T10", 50, 2000, 1000, [5]),
    make_quote("b", "Beta", "02T10", 110, 2400, 600, [5]),
    make_quote("b", "Beta", "02T12", 60, 100, 200, [5]),
    make_quote("c", "Gamma", "02T10", 5, 500, 0, []),
    make_quote("d", "Delta", "01T10", 1, 100, 100, [1]),
    make_quote("e", "Epsilon", "02T10", -1, 100, 10, [1]),
    make_quote("f", "Zeta", "02T10", 2, 100, 10, [1], total_supply=None),
    make_quote("g", "Eta", "01T10", 10, 300, 150, [1, None, 3]),
    make_quote("h", "Eta", "01T10", 20, 500, 50, None),
]


@pytest.fixture
def cleaned(spark):
    return validation.validate(make_records_df(spark, RECORDS))


def test_counts_and_rejected_ids(cleaned):
    assert (cleaned.rows_before, cleaned.rows_after) == (11, 7)
    assert_same_rows(cleaned.rejected_ids, [("d",), ("e",), ("f",)])
    assert cleaned.valid.schema == HISTORY


def test_deduplicates_to_latest_timestamp_and_summarises_sparklines(cleaned):
    assert_same_rows(
        cleaned.valid.filter("id != 'b'").select(
            "id", "last_updated", "avg_7d", "max_7d", "low_7d"
        ),
        [
            ("a", parse_utc("2024-03-01T11:00"), 3.0, 6.0, 1.0),
            ("a", parse_utc("2024-03-02T10:00"), 3.0, 4.0, 2.0),
            ("c", parse_utc("2024-03-02T10:00"), None, None, None),
            ("g", parse_utc("2024-03-01T10:00"), None, 3.0, 1.0),
            ("h", parse_utc("2024-03-01T10:00"), None, None, None),
        ],
    )


def test_daily_totals_and_latest_date_rankings(cleaned):
    expected_totals = [(day("2024-03-01"), 4, 3800), (day("2024-03-02"), 3, 4100)]
    assert_same_rows(daily_totals(cleaned.valid), expected_totals)
    by_price_df = observations.rank_current(cleaned.valid, "current_price", "rank")
    assert_same_rows(
        collect_tuples(by_price_df, "name", "rank"),
        [("Alpha", 1), ("Beta", 1), ("Gamma", 3)],
    )
    by_cap_df = observations.sort_by_date_and_market_cap(
        observations.get_current_observations(cleaned.valid)
    )
    assert collect_tuples(by_cap_df, "name") == [("Beta",), ("Alpha",), ("Gamma",)]


def test_leaderboard_ranks_zero_volume_asset_before_excluding_it(
    cleaned, either_group_size
):
    assert collect_tuples(leaderboard.build_leaderboard(cleaned.valid)) == [
        ("Beta", 2200, 1, 80, 2, 1000, 0.5, 1, 1, 1),
        ("Alpha", 1100, 2, 105, 1, 120, 0.1, 3, 2, 2),
        ("Eta", 400, 4, 15, 3, 150, 0.5, 1, 3, 3),
    ]


def make_partially_valid_df(spark, valid_count: int, total_count: int):
    rows = [
        make_record(str(n), price=1 if n < valid_count else -1)
        for n in range(total_count)
    ]
    return make_records_df(spark, rows)


@pytest.mark.parametrize(("valid", "total"), [(1, 10), (3, 30), (0, 0)])
def test_quality_gate_fails_at_ten_percent_valid_and_reports_counts(
    spark, tmp_path, valid, total
):
    with pytest.raises(
        validation.QualityGateError, match=f"{valid} of {total}"
    ) as exc_info:
        validation.validate(
            make_partially_valid_df(spark, valid, total), report_dir=str(tmp_path)
        )
    assert (exc_info.value.rows_before, exc_info.value.rows_after) == (total, valid)
    assert exc_info.value.rejected_ids.count() == total - valid


def test_quality_gate_threshold_is_configurable(spark):
    assert validation.validate(make_partially_valid_df(spark, 2, 10)).rows_after == 2
    with pytest.raises(validation.QualityGateError):
        validation.validate(make_partially_valid_df(spark, 2, 10), min_valid_share=0.2)


def test_counts_and_ids_are_reported(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "quotemill"):
        validation.validate(make_partially_valid_df(spark, 2, 4))
    assert "4 rows before validation, 2 after" in caplog.text
    for total in (9, 4):
        validation.validate(
            make_partially_valid_df(spark, 2, total), report_dir=str(tmp_path)
        )
    counts_df = reports.latest(spark, str(tmp_path), "counts")
    assert collect_tuples(counts_df, "rows_before", "rows_after") == [(4, 2)]
    assert_same_rows(
        reports.latest(spark, str(tmp_path), "rejected_ids"), [("2",), ("3",)]
    )


def test_nan_is_treated_as_missing_not_negative(spark):
    checks_df = make_records_df(spark, [make_record(price=math.nan)]).select(
        rules.all_non_negative(), rules.all_present(), rules.is_valid()
    )
    assert tuple(checks_df.first()) == (True, False, False)


def test_drops_unparseable_timestamps_and_keeps_nulls(spark):
    result = validation.validate(
        make_records_df(spark, [make_record("a", "junk"), make_record("b", None)])
    )
    assert collect_tuples(result.valid, "id", "updated_date") == [("b", None)]
    assert (result.rows_before, collect_tuples(result.rejected_ids)) == (1, [("a",)])


def test_deduplication_key_includes_fields_dropped_from_history(spark):
    rows = [
        make_record(),
        make_record(symbol="x"),
        make_record(roi={"times": 1.0}),
        make_record(source_file="other"),
    ]
    assert validation.validate(make_records_df(spark, rows)).rows_after == 3


def test_level_columns_are_selected_by_type_and_name():
    columns = rules.level_columns(SNAPSHOTS)
    assert len(columns) == 12
    assert not {"sparkline_in_7d", "roi", "price_change_24h"} & set(columns)


def test_null_struct_flattens_to_nulls(spark):
    flattened_df = prepare.flatten(
        make_records_df(spark, [make_record(), make_record(sparkline=[1, None])])
    )
    assert collect_tuples(flattened_df, "roi_times", "sparkline_prices") == [
        (None, None),
        (None, [1.0, None]),
    ]
