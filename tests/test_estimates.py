"""Check that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from quotemill.market import comovement, queries
from tests.messy import make_messy_tables
from tests.support import make_record, make_records_df, collect_tuples, write_data_dir


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_data_dir(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="module")
def history(data_dir):
    return pd.read_parquet(f"{data_dir}/market_history.parquet")


def test_approx_distinct_assets(spark, data_dir, history):
    ids_by_date = dict(list(history.groupby("updated_date")["id"]))
    result = collect_tuples(queries.approx_distinct_assets(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(ids_by_date)
    for date, row_count, day_assets, week_assets in result:
        week_ids = pd.concat(
            ids
            for other_date, ids in ids_by_date.items()
            if 0 <= (date - other_date).days < 7
        )
        assert row_count == len(ids_by_date[date])
        assert day_assets == pytest.approx(ids_by_date[date].nunique(), rel=0.03)
        assert week_assets == pytest.approx(week_ids.nunique(), rel=0.03)


def test_approx_daily_quantiles(spark, data_dir, history):
    rows_by_date = dict(list(history.groupby("updated_date")))
    result = collect_tuples(queries.approx_daily_quantiles(spark, data_dir))
    assert len(result) == 3 * len(rows_by_date)
    for date, metric, count, *estimates in result:
        values = rows_by_date[date][metric].to_numpy(float)
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


def test_approx_frequent_names(spark, data_dir, history):
    non_null_pdf = history.dropna(subset=["name", "updated_date"])
    week_starts = (
        pd.to_datetime(non_null_pdf["updated_date"])
        .dt.to_period("W")
        .dt.start_time.dt.date
    )
    result = queries.approx_frequent_names(spark, data_dir).toPandas()
    for week, names in non_null_pdf.groupby(week_starts)["name"]:
        estimates = result[result["week_start"] == week].set_index("name")
        exact = names.value_counts()
        assert (estimates["week_rows"] == len(names)).all()
        assert set(exact[exact >= 0.01 * len(names)].index) <= set(estimates.index)
        assert (exact[estimates.index] >= 0.008 * len(names)).all()
        assert (
            (estimates["estimated_rows"] - exact[estimates.index]).abs()
            <= 0.001 * len(names)
        ).all()


def test_approx_market_cap_percentiles(spark, data_dir, history):
    result = (
        queries.approx_cap_rank(spark, data_dir)
        .toPandas()
        .sort_values("avg_market_cap")
    )
    means = history.groupby("name", dropna=False)["market_cap"].mean()
    np.testing.assert_allclose(result["avg_market_cap"], means.sort_values())
    exact = (result["avg_market_cap"].rank(method="min", ascending=False) - 1) / len(
        result
    )
    assert (result["share_above"] - exact).abs().max() <= 0.004
    assert result["share_above"].is_monotonic_decreasing


def test_mirror_pairs_have_high_recall_on_sample_data(spark, data_root):
    snapshots = pd.read_parquet(data_root / "sf0.1/market_snapshots.parquet")
    snapshots["at"] = pd.to_datetime(
        snapshots["last_updated"], format="ISO8601", errors="coerce", utc=True
    )
    latest_by_id = {}
    for row in snapshots.dropna(subset=["id", "at", "sparkline_in_7d"]).itertuples():
        prices = row.sparkline_in_7d["price"]
        if (
            prices is not None
            and len(prices) == 168
            and (np.isfinite(prices) & (prices > 0)).all()
        ):
            candidate = (row.at, prices.tolist())
            latest_by_id[row.id] = max(latest_by_id.get(row.id, candidate), candidate)
    midnight = max(latest_by_id.values())[0].floor("D")
    returns = pd.DataFrame(
        {
            asset: np.diff(np.log(prices[: 168 - timestamp.hour]))[-120:]
            for asset, (timestamp, prices) in latest_by_id.items()
            if timestamp >= midnight
        }
    )
    exact = {
        (a, b): r for (a, b), r in returns.corr().stack().items() if a < b and r >= 0.98
    }

    pairs = collect_tuples(queries.mirror_asset_pairs(spark, str(data_root / "sf0.1")))
    assert len(pairs) == len({row[:2] for row in pairs}) >= 0.99 * len(exact) > 0
    assert [r for _, _, r in pairs] == pytest.approx([exact[a, b] for a, b, _ in pairs])


def test_mirror_pairs_align_by_hour_and_exclude_invalid_sparklines(spark):
    random_walk = np.exp(
        np.random.default_rng(0).normal(0, 0.01, 180).cumsum()
    ).tolist()
    early = "2024-03-10T00:20:00Z"
    late = "2024-03-10T09:59:00Z"
    rows = [
        make_record("coin", early, sparkline=random_walk[:168]),
        make_record(
            "wrapped", late, sparkline=[3 * price for price in random_walk[9:177]]
        ),
        make_record(
            "wrapped", "2024-03-09T00:00:00Z", sparkline=random_walk[:168][::-1]
        ),
        make_record("lagging", late, sparkline=random_walk[:168]),
        make_record("stale", "2024-03-09T23:59:00Z", sparkline=random_walk[:168]),
        make_record("holed", early, sparkline=[None, *random_walk[1:168]]),
        make_record(None, early, sparkline=random_walk[:168]),
        *(
            make_record(pegged_id, early, sparkline=[1.0] * 168)
            for pegged_id in ("peg", "other peg")
        ),
    ]
    pairs = collect_tuples(comovement.find_mirror_pairs(make_records_df(spark, rows)))
    assert pairs == [("coin", "wrapped", pytest.approx(1.0))]
