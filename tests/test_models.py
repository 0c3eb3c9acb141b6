"""Test the models against NumPy reference results, synthetic patterns and holdout dates."""

import math
from datetime import timedelta
from statistics import geometric_mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.models import factors, forecasts, manipulation, queries
from quotemill.sources import tables
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import compute_daily_returns
from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    make_history_df,
    make_observation,
    make_record,
    make_records_df,
    collect_tuples,
    parse_utc,
    write_data_dir,
)


def timestamp_for_day(day_offset: int):
    return parse_utc("2024-01-01T12:00") + timedelta(days=int(day_offset))


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_factors_match_leading_singular_vectors(spark, request, source):
    history_df = tables.history(spark, request.getfixturevalue(source))
    returns = (
        compute_daily_returns(history_df)
        .toPandas()
        .pivot(index="id", columns="updated_date")
    )
    _, singular_values, vt = np.linalg.svd(
        returns.clip(-0.5, 0.5).fillna(0), full_matrices=False
    )
    result_pdf = (
        factors.market_factors(history_df).toPandas().sort_values("updated_date")
    )
    assert set(result_pdf["factor"]) == {1, 2, 3}
    for factor, group in result_pdf.groupby("factor"):
        assert abs(group["loading"] @ vt[factor - 1]) == pytest.approx(1)
        expected_share = singular_values[factor - 1] ** 2 / (singular_values**2).sum()
        np.testing.assert_allclose(group["explained_share"], expected_share)


def test_rank_one_matrix_has_one_factor(spark):
    rows = [
        make_observation(asset, timestamp_for_day(n), 1 + n % 3 / 10)
        for asset in "ab"
        for n in range(9)
    ]
    result_df = factors.market_factors(make_history_df(spark, rows))
    assert_same_rows(
        result_df.select("factor", "explained_share").distinct(), [(1, 1.0)]
    )


def test_adjusted_caps_match_least_squares_per_connected_component(spark):
    rng = np.random.default_rng(0)
    components = [
        {f"chain {n}": [n, n + 1] for n in range(12)} | {"patchy": [0, 5, 6]},
        {"always": [20, 21, 22], "twice": [20, 22], "once": [21]},
        {"alone": [40]},
    ]
    rows = [make_observation(None), make_observation("undated", None)]
    expected = []
    for component in components:
        asset_days = pd.DataFrame(
            [{"a": a, "d": d} for a, days in component.items() for d in days]
        )
        caps = rng.integers(100, 10_000, len(asset_days))
        for (asset, day_offset), cap in zip(
            asset_days.itertuples(index=False), caps.tolist()
        ):
            rows += [
                make_observation(
                    asset, timestamp_for_day(day_offset), market_cap=cap + delta
                )
                for delta in (-5, 5)
            ]
        asset_dummies, date_dummies = pd.get_dummies(asset_days["a"]), pd.get_dummies(
            asset_days["d"]
        )
        coefs = np.linalg.lstsq(
            np.hstack([asset_dummies, date_dummies]).astype(float), np.log(caps)
        )[0]
        log_caps = coefs[: len(component)] + coefs[len(component) :].mean()
        expected += [
            (
                asset,
                len(component[asset]),
                geometric_mean(caps[asset_dummies[asset]]),
                math.exp(log_cap),
            )
            for asset, log_cap in zip(asset_dummies, log_caps)
        ]
    assert_same_rows(
        factors.coverage_adjusted_caps(make_history_df(spark, rows)), expected
    )


def test_factor_models_handle_8200_dates(spark):
    rng = np.random.default_rng(0)
    days = np.arange(8_200)
    returns = rng.normal(0, 0.01, (4, len(days)))
    market_effect = rng.normal(0, 0.3, len(days))
    spans = [days[:5_000], days[4_000:7_000], days[6_900:], days[100:200]]
    rows = [
        make_observation(
            str(n),
            timestamp_for_day(day),
            price,
            market_cap=round(math.exp(25 + n + market_effect[day])),
        )
        for n, span in enumerate(spans)
        for day, price in zip(span, np.exp(returns[n].cumsum())[span])
    ]
    history_df = make_history_df(spark, rows)

    adjusted_df = factors.coverage_adjusted_caps(history_df).select(
        "id", "adjusted_cap"
    )
    assert_same_rows(
        adjusted_df,
        [(str(n), math.exp(25 + n + market_effect.mean())) for n in range(4)],
    )
    observed_mask = np.array([np.isin(days, span[1:]) for span in spans])
    vt = np.linalg.svd((returns * observed_mask)[:, 1:], full_matrices=False)[2]
    result_pdf = (
        factors.market_factors(history_df).toPandas().sort_values("updated_date")
    )
    similarities = [
        abs(group["loading"] @ vt[n - 1]) for n, group in result_pdf.groupby("factor")
    ]
    assert similarities == pytest.approx([1, 1, 1])


def test_volume_forecast_beats_naive_baseline(spark, sample):
    result_pdf = queries.volume_forecast(spark, sample).toPandas()
    errors = result_pdf[["predicted_log_volume", "previous_log_volume"]].sub(
        result_pdf["actual_log_volume"], axis=0
    )
    model_rmse, naive_rmse = np.sqrt((errors**2).mean(skipna=False))
    assert result_pdf["updated_date"].nunique() == 14 and model_rmse < 0.95 * naive_rmse


def test_volume_forecast_has_no_target_leakage(spark, messy):
    history_df = tables.history(spark, messy)
    is_latest_date = (
        F.col("updated_date") == history_df.agg(F.max("updated_date")).first()[0]
    )
    perturbed_volume = F.col("total_volume") * F.when(is_latest_date, 0.5).otherwise(1)
    perturbed_df = history_df.withColumn("total_volume", perturbed_volume)
    before, after = (
        collect_tuples(
            forecasts.forecast_volume(df), "id", "updated_date", "predicted_log_volume"
        )
        for df in (history_df, perturbed_df)
    )
    assert before and all(math.isfinite(row[2]) for row in before)
    assert_same_rows(after, before)


def test_dropout_risk_ranks_dropped_assets_higher(spark, sample):
    result_pdf = queries.dropout_risk(spark, sample).toPandas().set_index("id")
    history_pdf = pd.read_parquet(f"{sample}/market_history.parquet")[
        ["id", "updated_date"]
    ].dropna()
    cutoff = history_pdf["updated_date"].max() - timedelta(days=14)
    days_after_cutoff = history_pdf["updated_date"].map(
        lambda date: (date - cutoff).days
    )
    assert sorted(result_pdf.index) == sorted(
        set(history_pdf["id"][days_after_cutoff.between(-2, 0)])
    )
    assert (
        result_pdf["dropped_out"]
        == ~result_pdf.index.isin(history_pdf["id"][days_after_cutoff >= 8])
    ).all()

    risk = result_pdf["risk"].to_numpy()
    dropped = result_pdf["dropped_out"].to_numpy()
    assert ((risk >= 0) & (risk <= 1)).all()
    assert np.greater.outer(risk[dropped], risk[~dropped]).mean() >= 0.75


def test_dropout_risk_ignores_data_after_cutoff(spark, data_root):
    history_df = tables.history(spark, str(data_root / "sf0.01"))
    latest_date = history_df.agg(F.max("updated_date")).first()[0]
    pre_cutoff_df = history_df.where(
        F.col("updated_date") <= latest_date - timedelta(days=14)
    )
    masked_df = pre_cutoff_df.union(
        make_history_df(spark, [make_observation("newcomer", updated_date=latest_date)])
    )
    before, after = (
        dict(collect_tuples(forecasts.predict_dropout_risk(df), "id", "risk"))
        for df in (history_df, masked_df)
    )
    assert len(set(before.values())) > 1 and after == pytest.approx(before)


def test_forecasts_fall_back_without_training_data(spark):
    history_df = make_history_df(
        spark, [make_observation("a", timestamp_for_day(n)) for n in (0, 13, 14)]
    )
    assert collect_tuples(
        forecasts.forecast_volume(history_df), "predicted_log_volume"
    ) == [(math.log(10),)]
    assert collect_tuples(forecasts.predict_dropout_risk(history_df)) == [
        ("a", False, 0.5)
    ]


def test_manipulation_score_uses_per_asset_baseline(spark):
    rng = np.random.default_rng(0)
    size_fields = {"market_cap": 10_000, "circulating_supply": 10_000.0}

    def make_baseline_observation(asset, day_offset, base_volume):
        price = rng.normal(1, 0.01)
        volume = base_volume * rng.lognormal(0, 0.2)
        return make_observation(
            asset,
            timestamp_for_day(day_offset),
            price,
            total_volume=volume,
            **size_fields,
        )

    history_rows = [
        make_baseline_observation(asset, n, base_volume)
        for asset, base_volume in (("quiet", 50), ("busy", 2000), ("middling", 300))
        for n in range(40)
    ]
    rally_fields = {"total_volume": 2000.0, "price_change_percentage_24h": 6.0}
    cases = {
        "ordinary": ("quiet", {"total_volume": 55.0}, None),
        "busy as ever": ("busy", {"total_volume": 2000.0}, None),
        "newly listed": ("unknown", {"total_volume": 900.0}, None),
        "fake volume": ("quiet", {"total_volume": 2000.0}, "wash_trading"),
        "in the news": ("quiet", rally_fields, "volume_surge"),
        "pumped": ("quiet", {"price_change_percentage_24h": 60.0}, "price_jump"),
        "painted": ("quiet", {"sparkline": [0.7]}, "off_market_price"),
        "padded": ("quiet", {"circulating_supply": 2000.0}, "cap_mismatch"),
        "unusable": (
            None,
            {"price": math.nan, "total_volume": -1.0, "market_cap": 0},
            None,
        ),
    }
    defaults = {
        **size_fields,
        "total_volume": 50.0,
        "price_change_percentage_24h": 0.5,
        "sparkline": [1.0],
    }
    records = [
        make_record(asset, source_file=case, **defaults | overrides)
        for case, (asset, overrides, _) in cases.items()
    ]
    result_df = manipulation.score_records(
        make_records_df(spark, records), make_history_df(spark, history_rows)
    )
    assert_same_rows(
        result_df.select("source_file", "main_signal", F.col("score") > 0.5),
        [(case, signal, signal is not None) for case, (_, _, signal) in cases.items()],
    )


def test_consistently_inflated_volume_is_flagged_as_market_outlier(spark):
    volumes = {f"honest {n}": 5.0 + n for n in range(12)} | {"washed": 900.0}
    history_rows = [
        make_observation(asset, timestamp_for_day(n), total_volume=volume)
        for asset, volume in volumes.items()
        for n in range(40)
    ]
    records = [
        make_record(asset, price=100, total_volume=volume)
        for asset, volume in volumes.items()
    ]
    result_df = manipulation.score_records(
        make_records_df(spark, records), make_history_df(spark, history_rows)
    )
    assert collect_tuples(result_df.where("score > 0"), "id", "main_signal") == [
        ("washed", "high_turnover")
    ]


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_every_record_has_manipulation_score(spark, request, source):
    data_dir = request.getfixturevalue(source)
    scores = queries.manipulation_scores(spark, data_dir).toPandas()["score"]
    assert (
        len(scores) == tables.read_snapshots(spark, data_dir).count()
        and scores.between(0, 1).all()
    )
