import math

import pytest
from pyspark.sql import functions as F

from quotemill.functions import json_text, numbers, search, series, times
from tests.support import assert_same_rows, day, collect_tuples, parse_utc


def assert_expression_results(spark, data_type: str, cases: list[tuple], *expressions):
    """Check expressions against cases of the form (value of column `x`, *expected results)."""
    input_df = spark.createDataFrame(
        list(enumerate(case[0] for case in cases)), f"n int, x {data_type}"
    )
    result_df = input_df.select(
        "n", *(expr.alias(f"e{i}") for i, expr in enumerate(expressions))
    )
    assert_same_rows(result_df, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_parses_timestamp_strings_to_utc_and_local_date(spark):
    out_of_range = ["2024-02-30T08:15:00Z", "2024-03-01T25:00:00Z"]
    unparseable = [
        "",
        "junk",
        "now",
        "2024",
        "10:30",
        "2025-0203",
        "2025-02-03Z",
        *out_of_range,
    ]
    cases = [
        (
            "2024-03-01T23:30:00.307Z",
            parse_utc("2024-03-01T23:30:00.307"),
            day("2024-03-01"),
            False,
        ),
        (
            "2024-03-01T23:30:00-08:00",
            parse_utc("2024-03-02T07:30"),
            day("2024-03-01"),
            False,
        ),
        (
            "2024-03-01T01:00:00+0530",
            parse_utc("2024-02-29T19:30"),
            day("2024-03-01"),
            False,
        ),
        ("2024-03-01T23:30", parse_utc("2024-03-01T23:30"), day("2024-03-01"), False),
        ("2024-03-01", parse_utc("2024-03-01T00:00"), day("2024-03-01"), False),
        ("2025-02-03T06:38Z", parse_utc("2025-02-03T06:38"), day("2025-02-03"), False),
        (
            "2025-02-03T16:38-08:00",
            parse_utc("2025-02-04T00:38"),
            day("2025-02-03"),
            False,
        ),
        ("2025-02-03T06+01", parse_utc("2025-02-03T05:00"), day("2025-02-03"), False),
        (
            "2025-02-03T06:38:01,5Z",
            parse_utc("2025-02-03T06:38:01.5"),
            day("2025-02-03"),
            False,
        ),
        (
            "20250203T063801Z",
            parse_utc("2025-02-03T06:38:01"),
            day("2025-02-03"),
            False,
        ),
        ("20250203T0038+0100", parse_utc("2025-02-02T23:38"), day("2025-02-03"), False),
        (None, None, None, False),
        *((text, None, None, True) for text in unparseable),
    ]
    parsers = (times.parse_instant, times.written_date, times.is_unreadable)
    assert_expression_results(
        spark, "string", cases, *(parse("x") for parse in parsers)
    )


def test_parses_fetch_time_from_path_suffix(spark):
    cases = [
        (
            "a/markets_2024-03-01_00-10-59.json",
            parse_utc("2024-03-01T00:10:59"),
            day("2024-03-01"),
        ),
        ("markets_2024-03-01_00-10-59.json.tmp", None, None),
        ("markets_2024-13-01_00-10-59.json", None, None),
        ("2024-03-01_00-10-59.json/other.json", None, None),
    ]
    assert_expression_results(
        spark, "string", cases, times.parse_fetch_time("x"), times.fetch_date("x")
    )


def test_truncates_to_hour_day_and_week_in_utc(spark):
    cases = [
        (
            parse_utc("2025-01-01T00:59:59.999"),
            parse_utc("2025-01-01T00:00"),
            day("2024-12-30"),
        ),
        (
            parse_utc("1969-12-31T23:59:59.5"),
            parse_utc("1969-12-31T23:00"),
            day("1969-12-29"),
        ),
    ]
    hour = times.hour_start(times.epoch_hour("x"))
    week = times.week_start(times.utc_date("x"))
    assert_expression_results(spark, "timestamp", cases, hour, week)


def test_series_mean_and_finiteness(spark):
    cases = [
        ([1.0, 2.0, 6.0], 3.0, True),
        ([1.0, None, 3.0], None, False),
        ([1.0, math.nan], math.nan, False),
        ([1.0, math.inf], math.inf, False),
        ([], None, False),
        (None, None, False),
    ]
    is_finite = series.all_finite("x").eqNullSafe(True)
    assert_expression_results(
        spark, "array<double>", cases, series.array_mean("x"), is_finite
    )


def test_series_median_and_normalization(spark):
    cases = [
        ([1.0, 2.0, 6.0], 2.0, [-2.0, -1.0, 3.0]),
        ([4.0, 4.0], 4.0, [0.0, 0.0]),
        ([], None, []),
    ]
    normalized = series.scale_to_norm(series.mean_center("x"), math.sqrt(14))
    assert_expression_results(
        spark, "array<double>", cases, series.sorted_median("x"), normalized
    )


def test_ratios_round_half_up_and_handle_invalid_denominators(spark):
    cases = [
        (200_000, 0.00001, 0.00001),
        (0, None, 0.0),
        (-4, -0.25, 0.0),
        (None, None, 0.0),
    ]
    numerator = F.lit(1.0)
    ratios = numbers.rounded_ratio(numerator, "x", 5), numbers.ratio_or_zero(
        numerator, "x", 5
    )
    assert_expression_results(spark, "bigint", cases, *ratios)


@pytest.mark.parametrize("places", [0, 3, 5])
def test_round_half_up_matches_spark_round(spark, places):
    midpoints = (F.col("id") * 5) / 10 ** (places + 1)
    random_values = F.randn(0) * F.pow(10, F.col("id") % 30 - 10)
    edge_cases = F.lit([math.nan, math.inf, -math.inf, 1.005, 2.5, -2.5, 1e308])
    inputs = F.concat(F.array(midpoints, random_values), edge_cases)
    df = spark.range(50_000).select(F.explode(inputs).alias("x"))
    matches_builtin = F.equal_null(
        numbers.round_half_up(F.col("x"), places), F.round("x", places)
    )
    assert df.filter(~matches_builtin).isEmpty()


def test_correlation_with_a_constant_is_null(spark):
    rows = [(1.0, 0.1, 5.0), (2.0, 0.1, 3.0), (3.0, 0.1, 1.0)]
    df = spark.createDataFrame(rows, ["x", "c", "y"])
    result = df.agg(numbers.correlation("x", "c"), numbers.correlation("x", "y"))
    assert_same_rows(collect_tuples(result), [(None, -1.0)])


def test_binary_search_counts_boundaries_at_or_below_value(spark):
    cases = [
        (0.0, 0, 0),
        (1.0, 1, 0),
        (2.0, 3, 0),
        (3.0, 3, 0),
        (math.nan, 4, 0),
        (None, 0, 0),
    ]
    boundaries = [1.0, 2.0, 2.0, math.inf]
    assert_expression_results(
        spark,
        "double",
        cases,
        search.count_at_most(boundaries, "x"),
        search.count_at_most([], "x"),
    )


def test_classify_json_accepts_exactly_one_document(spark):
    # Synthetic test inputs that are intentionally malformed.
    malformed = [
        "[1, 2",
        "[1] x",
        "{} {}",
        "1, 2",
        "1] [2",
        "{'a': 1}",
        "[NaN]",
        '"open',
        " ",
    ]
    malformed += [
        '1, "a": 2',
        '1}, {"a": 2',
        "1], [2",
        '"',
        "[1,]",
        '"\\x"',
        "01",
        '{"end": 1',
    ]
    cases = [
        (" \r\n\t", "blank"),
        ("", "blank"),
        (' [1, {"a": []}]\n', "array"),
        ('{"a": 1, "a": 2}', "object"),
        *((text, "scalar") for text in ("null", "-1.5e3", '"text"', "true")),
        *((text, "malformed") for text in malformed),
    ]
    assert_expression_results(spark, "string", cases, json_text.classify_json("x"))


def test_json_type_detects_whole_numbers_in_any_notation(spark):
    whole_numbers = [
        "7",
        "7.0",
        "70.00",
        "0.0",
        "-0.0",
        "1e3",
        "1.5e1",
        "1e300",
        "9" * 30,
    ]
    cases = [
        *((text, "whole") for text in whole_numbers),
        *((text, "fraction") for text in ("0.5", "1e-30", "12345678901234567890.5")),
        ('"7"', "string"),
        ("null", "null"),
        ("false", "boolean"),
        ("[1]", "array"),
        ("{}", "object"),
    ]
    assert_expression_results(
        spark, "string", cases, json_text.json_type(F.parse_json("x"))
    )
