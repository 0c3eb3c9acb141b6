"""Test the generic operators against brute-force results on inputs with ties and edge cases."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators import matching, ranking, skew, slicing
from quotemill.operators.components import connected_components
from quotemill.operators.running import RunningAggregate, with_running_aggregates
from quotemill.operators.similarity import find_correlated_pairs
from quotemill.operators.skyline import skyline
from quotemill.sources.scratch import materialize
from tests.support import assert_same_rows, collect_tuples, settings, parse_utc

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    5e-324,
    1.0,
    math.nextafter(1.0, 2),
]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["x", "y", None]),
            st.sampled_from(EDGE_CASE_NUMBERS) | st.floats(),
        ),
        min_size=20,
    ),
    within=st.sampled_from([[], ["g"]]),
    descending=st.booleans(),
)
def test_sliced_rank_matches_window_rank(spark, split_groups, rows, within, descending):
    df = spark.createDataFrame(rows, "g string, v double")
    sort_order = F.desc_nulls_last("v") if descending else F.asc_nulls_last("v")
    expected_df = df.withColumn(
        "r", F.rank().over(Window.partitionBy(*within).orderBy(sort_order))
    )
    actual_df = ranking.with_rank(df, "v", "r", within=within, descending=descending)
    assert_same_rows(actual_df, expected_df)


def test_rank_distinguishes_integers_beyond_double_precision(spark, split_groups):
    df = spark.createDataFrame([(2**60 + n % 3,) for n in range(90)], "v bigint")
    with settings(spark, NO_COALESCE_SETTINGS):
        ranks = [
            row.r for row in ranking.with_rank(df, "v", "r", ordered=True).collect()
        ]
    assert ranks == [1] * 30 + [31] * 30 + [61] * 30


@pytest.mark.parametrize("common", [7.0, None, math.nan])
def test_slicing_spreads_duplicate_values_across_buckets(spark, common):
    skewed_value = F.when(F.col("id") % 3 == 0, F.lit(common)).otherwise(F.sqrt("id"))
    df = slicing.with_row_id(
        materialize(spark.range(30_000).select(skewed_value.alias("v")))
    )
    (slicer,) = slicing.Slicing.of(df, ("v", True))
    bucket_sizes_df = slicer.assign(df).groupBy("_slice", "_part").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 16


def test_medians_are_exact(spark, either_group_size):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(6)) for _ in range(size)] for size in range(1, 30)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    result_df = ranking.exact_medians(
        spark.createDataFrame(rows, "g int, v double"), "v", "m", within=["g"]
    )
    assert_same_rows(
        result_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_hot_keys_must_exceed_max_group_rows(spark):
    df = spark.range(100).select(
        F.when(F.col("id") < 40, 0).otherwise(F.col("id")).alias("k")
    )
    assert skew.find_hot_keys(df, "k") == []
    with settings(spark, {"spark.quotemill.maxGroupRows": "39"}):
        assert skew.find_hot_keys(df, "k") == [0]


@pytest.mark.parametrize("hot", [[], ["a"]])
def test_running_aggregates_span_hourly_buckets_of_hot_key(spark, hot):
    rng = random.Random(0)
    start = parse_utc("1969-12-31T20:00")
    rows = [
        (key, start + timedelta(minutes=minute), rng.choice([None, 1, 2, 3, minute]))
        for key in "ab"
        for minute in rng.sample(range(600), 40)
    ]
    aggregates = {
        "sum": RunningAggregate("sum", "v"),
        "previous": RunningAggregate("nearest", "v"),
        "next": RunningAggregate("nearest", "v", later=True),
        "least_later_today": RunningAggregate("min", "v", later=True, daily=True),
    }
    expected = []
    for key, timestamp, value in rows:
        non_null = sorted((t, v) for k, t, v in rows if k == key and v is not None)
        preceding = [v for t, v in non_null if t < timestamp]
        following = [v for t, v in non_null if t > timestamp]
        rest_of_day_min = min(
            (v for t, v in non_null if t > timestamp and t.date() == timestamp.date()),
            default=None,
        )
        neighbours = [None, *preceding][-1], [*following, None][0]
        expected.append(
            (key, timestamp, value, sum(preceding), *neighbours, rest_of_day_min)
        )
    df = spark.createDataFrame(rows, "k string, t timestamp, v bigint")
    assert_same_rows(
        with_running_aggregates(df, "k", "t", aggregates, hot=hot), expected
    )


def test_time_range_filter_keeps_target_rows_and_skips_large_gaps(spark):
    target_days = [None, *range(0, 60, 2), 500]
    days_df = spark.range(600).select(F.nullif("id", F.lit(599)).alias("day"))
    df = days_df.withColumn("t", F.timestamp_seconds(F.col("day") * 86_400 + 86_399))
    target_df = df.filter(F.col("day").isin(target_days[1:]) | F.isnull("day"))
    matched_days = {
        row.day
        for row in df.filter(matching.build_time_range_filter(target_df, "t")).collect()
    }
    assert set(target_days) <= matched_days and len(matched_days) < 60


@pytest.mark.parametrize(
    "shape", ["few values", "all on the front", "one common value"]
)
def test_skyline_matches_brute_force(spark, either_group_size, shape):
    rng = random.Random(0)

    def make_point():
        x, y = rng.randrange(40), rng.randrange(40)
        if shape == "few values":
            return (
                x % 4,
                y % 4,
                rng.choice([-math.inf, 6 - x % 4 - y % 4, rng.randrange(4)]),
            )
        if shape == "one common value" and rng.random() < 0.5:
            x = 20
        return x, y, -x - y + (rng.randrange(3) if shape == "one common value" else 0)

    points = [tuple(map(float, make_point())) for _ in range(500)] + [
        (0.0, 0.0, math.inf)
    ] * 2
    pareto_front = [
        p
        for p in points
        if not any(q != p and all(map(float.__ge__, q, p)) for q in points)
    ]
    df = spark.createDataFrame(
        [*points, (99.0, 99.0, None)], "x double, y double, z double"
    )
    assert_same_rows(skyline(df, ["x", "y", "z"]), pareto_front)


def test_connected_components_handles_chains_and_stars_across_arrow_batches(
    spark, either_group_size
):
    nodes = [f"n{i}" for i in range(400)] + ["￿", "\U0001f600"]
    random.Random(0).shuffle(nodes)
    chain, star = nodes[:250], nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        ("alone", "alone"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        edges_df = spark.createDataFrame(edges * 2, "a string, b string")
        result = collect_tuples(connected_components(edges_df))
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("tile_size", [2_000, 25])
def test_correlated_pairs_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(0)
    base_series = rng.standard_normal((60, 40))
    series = base_series[[0] * 80 + list(range(60)) * 3] + 0.12 * rng.standard_normal(
        (260, 40)
    )
    series[1] = 5 * series[0] + 3
    rows = [(f"{n:03}", values.tolist()) for n, values in enumerate(series)]
    rows.append(("flat", [1.0] * 40))
    df = spark.createDataFrame(rows, "id string, series array<double>")
    corr_matrix = np.corrcoef(series)
    expected = [
        (rows[i][0], rows[j][0], corr_matrix[i, j])
        for i, j in np.argwhere(np.triu(corr_matrix, 1) >= 0.98)
    ]
    pairs_df = find_correlated_pairs(
        df, "id", "series", 0.98, miss_rate=1e-7, tile_size=tile_size
    )
    assert len(expected) > 500
    assert_same_rows(pairs_df, expected)
