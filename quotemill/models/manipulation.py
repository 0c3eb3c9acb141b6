"""Anomaly scoring of raw records for fake volume and price manipulation.

The validation rule that volume stays below market cap applies equally to all assets, so it catches
only extreme cases. This module compares each record with its own asset's baseline. Baselines use
medians and interquartile ranges of daily closes, which are robust to past manipulation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName
from quotemill.functions.numbers import is_finite_positive
from quotemill.operators.skew import salted_join
from quotemill.schema import SPARKLINE_PRICES
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import compute_daily_closes, previous_day_value

# Z-scores at or below this threshold do not contribute to the anomaly score.
Z_SCORE_THRESHOLD = 2.5

# Weight of the market prior, in days of asset history. Stabilizes baselines for new assets.
_PRIOR_DAYS = 2

# Floors on the spreads, so that noise in a pegged price or constant volume is not flagged.
_MIN_TURNOVER_SPREAD = 0.2
_MIN_VOLATILITY = 0.01
_CAP_TOLERANCE = 0.05

# A normal distribution's interquartile range, in standard deviations.
_IQR_PER_STDDEV = 1.349

_QUARTILES = [0.25, 0.5, 0.75]


def _log_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.when(
        is_finite_positive(numerator) & is_finite_positive(denominator),
        F.log(numerator) - F.log(denominator),
    )


def _robust_stddev(quartiles: Column) -> Column:
    return (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV


def _turnover_z_score(turnover: Column, baseline: Column, spread: Column) -> Column:
    return (turnover - baseline) / F.greatest(spread, F.lit(_MIN_TURNOVER_SPREAD))


def compute_asset_baselines(history: DataFrame) -> DataFrame:
    """Compute each asset's median log turnover (volume / cap), its spread, and daily volatility."""
    daily_stats = compute_daily_closes(history, "market_cap", "total_volume").select(
        "id",
        _log_ratio("total_volume", "market_cap").alias("turnover"),
        F.log(F.col("close_price") / previous_day_value("close_price")).alias(
            "log_return"
        ),
    )
    turnover_quartiles = F.percentile("turnover", _QUARTILES)
    return daily_stats.groupBy("id").agg(
        F.count("turnover").alias("days"),
        turnover_quartiles[1].alias("turnover"),
        _robust_stddev(turnover_quartiles).alias("turnover_spread"),
        _robust_stddev(F.percentile("log_return", _QUARTILES)).alias("volatility"),
    )


def score_records(records: DataFrame, history: DataFrame) -> DataFrame:
    """Compute six anomaly signals, a `score` from 0 to 1, and a `main_signal` per raw record.

    Signals are z-scores, and are null when their inputs are missing:

    - `volume_surge`: turnover above the asset's baseline, or the market's if it has no history.
    - `high_turnover`: turnover above the market baseline, which detects persistently fake volume.
    - `wash_trading`: the larger of those two if `price_jump` is within the threshold, otherwise 0.
    - `price_jump`: a 24-hour change that is large relative to the asset's volatility.
    - `off_market_price`: a price far from the last value in the record's sparkline.
    - `cap_mismatch`: a market cap that differs from price times circulating supply.

    The score is 0 when no signal exceeds `Z_SCORE_THRESHOLD` and reaches 0.5 at a total excess of
    3. The three volume signals measure the same anomaly, so only the largest is counted.
    """
    baselines = materialize(compute_asset_baselines(history))
    turnover_quartiles = F.percentile_approx("turnover", _QUARTILES)
    market_stats = baselines.agg(
        turnover_quartiles[1].alias("turnover"),
        _robust_stddev(turnover_quartiles).alias("between_assets"),
        F.percentile_approx("turnover_spread", 0.5).alias("turnover_spread"),
        F.percentile_approx("volatility", 0.5).alias("volatility"),
    ).first()

    asset_weight = F.zeroifnull(F.col("days") / (F.col("days") + _PRIOR_DAYS))

    def market_prior(name: str) -> Column:
        return F.lit(market_stats[name]).cast("double")

    def shrink_to_prior(name: str) -> Column:
        return F.coalesce(
            asset_weight * F.col(name) + (1 - asset_weight) * market_prior(name),
            market_prior(name),
        )

    # Widen the spread for assets with little history, whose true baseline is more uncertain.
    cross_asset_spread = market_prior("between_assets")
    turnover_spread = F.hypot(
        shrink_to_prior("turnover_spread"), (1 - asset_weight) * cross_asset_spread
    )
    volatility = F.greatest(shrink_to_prior("volatility"), F.lit(_MIN_VOLATILITY))
    turnover = _log_ratio("total_volume", "market_cap")
    log_return_24h = _log_ratio(
        F.col("price_change_percentage_24h") + 100, F.lit(100.0)
    )
    implied_cap = F.col("current_price") * F.col("circulating_supply")
    z_scores = {
        "volume_surge": _turnover_z_score(
            turnover, shrink_to_prior("turnover"), turnover_spread
        ),
        "high_turnover": _turnover_z_score(
            turnover, market_prior("turnover"), cross_asset_spread
        ),
        "price_jump": F.abs(log_return_24h) / volatility,
        "off_market_price": F.abs(_log_ratio("current_price", "last_hourly"))
        / volatility,
        "cap_mismatch": F.abs(_log_ratio("market_cap", implied_cap)) / _CAP_TOLERANCE,
    }
    volume_signal = F.greatest("volume_surge", "high_turnover")
    is_price_stable = F.col("price_jump") <= Z_SCORE_THRESHOLD
    signal_cols = [*z_scores, "wash_trading"]

    scored_signals = [
        volume_signal,
        *map(F.col, ["price_jump", "off_market_price", "cap_mismatch"]),
    ]
    total_excess = sum(
        F.greatest(signal - Z_SCORE_THRESHOLD, F.lit(0.0)) for signal in scored_signals
    )
    # Later signals win ties, so `wash_trading` takes precedence over the volume signal it equals.
    strongest_signal = F.greatest(
        *(
            F.struct(
                F.col(name).alias("size"), F.lit(priority), F.lit(name).alias("name")
            )
            for priority, name in enumerate(signal_cols)
        )
    )
    quotes = records.withColumn(
        "last_hourly", F.try_element_at(SPARKLINE_PRICES, F.lit(-1))
    )
    return (
        salted_join(quotes, baselines, ["id"], ["source_file", "last_updated"], "left")
        .withColumns(z_scores)
        .withColumn("wash_trading", volume_signal * is_price_stable.cast("double"))
        .withColumn("evidence", total_excess)
        .select(
            "source_file",
            "id",
            "last_updated",
            "current_price",
            "market_cap",
            "total_volume",
            *signal_cols,
            F.expr("evidence / (evidence + 3) AS score"),
            F.when(F.col("evidence") > 0, strongest_signal["name"]).alias(
                "main_signal"
            ),
        )
    )
