"""Forecasting models trained on earlier history and tested on the most recent days.

Features use only trailing windows over one row per asset and day.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import clip, is_finite_positive
from quotemill.rankings.observations import days_before_latest
from quotemill.sources.scratch import materialize
from quotemill.timeseries.closes import (
    asset_day_window,
    compute_daily_closes,
    previous_day_value,
)

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def _rolling_mean(column: str, start_offset: int, end_offset: int) -> Column:
    """Return the per-asset mean over a range of day offsets relative to the current row."""
    return F.avg(column).over(asset_day_window().rangeBetween(start_offset, end_offset))


def _feature_array(*columns: Column) -> Column:
    """Assemble columns into a feature array, replacing nulls with zero."""
    return F.array(*(F.zeroifnull(column.cast("double")) for column in columns)).alias(
        "features"
    )


def _vectorize_features(samples: DataFrame) -> DataFrame:
    return materialize(samples).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def forecast_volume(history: DataFrame, test_days: int = 14) -> DataFrame:
    """Return one-day-ahead forecasts of each asset's log volume for the last `test_days`.

    A ridge regression predicts the day-over-day change. Volume tends to be mean-reverting with
    weekly seasonality, so features are based on rolling means and the day of week. Without
    training data, the forecast falls back to the previous day's value.
    """
    prev_log_volume = F.col("previous_log_volume")
    weekday = F.weekday("updated_date")
    samples = _vectorize_features(
        compute_daily_closes(history, "market_cap", "total_volume")
        .filter(is_finite_positive("total_volume"))
        .withColumn("actual_log_volume", F.log("total_volume"))
        .withColumn("previous_log_volume", previous_day_value("actual_log_volume"))
        .select(
            "id",
            "updated_date",
            "actual_log_volume",
            prev_log_volume,
            (F.col("updated_date") > days_before_latest(history, test_days)).alias(
                "is_test"
            ),
            _feature_array(
                *(
                    _rolling_mean("actual_log_volume", -days, -1) - prev_log_volume
                    for days in (2, 7, 28)
                ),
                *(weekday == day for day in range(6)),
            ),
        )
        .filter(prev_log_volume.isNotNull())
    )
    train_df = samples.filter("NOT is_test").withColumn(
        "label", F.col("actual_log_volume") - prev_log_volume
    )
    test_df = samples.filter("is_test")
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = (
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    forecast = (prev_log_volume + F.col("prediction")).alias("predicted_log_volume")
    return test_df.select(
        "id", "updated_date", "actual_log_volume", prev_log_volume, forecast
    )


def predict_dropout_risk(
    history: DataFrame, horizon: int = 14, label_start: int = 8, active_days: int = 3
) -> DataFrame:
    """Predict each active asset's dropout risk as of `horizon` days before the latest date.

    An asset is active on a date if it has a row in the `active_days` ending on that date, and is
    labelled `dropped_out` if it has no rows from `label_start` to `horizon` days later. A logistic
    regression is trained on all earlier dates whose labels were known at the cutoff. Declining
    volume and gaps in coverage are the main predictors.
    """
    valid_df = history.filter("id IS NOT NULL AND updated_date IS NOT NULL")
    price = F.when(is_finite_positive("current_price"), F.col("current_price"))
    daily_stats = valid_df.groupBy("id", "updated_date").agg(
        F.log1p(F.avg("total_volume")).alias("volume"),
        F.log1p(F.avg("market_cap")).alias("cap"),
        F.log(F.avg(price)).alias("price"),
    )

    def trend(column: str, recent_days: int) -> Column:
        return clip(
            _rolling_mean(column, 1 - recent_days, 0) - _rolling_mean(column, -27, -7),
            -3.0,
            3.0,
        )

    def dropout_label(offset: int) -> Column:
        return (
            F.count("*").over(
                asset_day_window().rangeBetween(offset + label_start, offset + horizon)
            )
            == 0
        )

    # Forward-fill each row over subsequent days on which the asset has no data but is still active.
    as_of_date = F.date_add("updated_date", "idle")
    samples = _vectorize_features(
        daily_stats.select(
            "id",
            "updated_date",
            F.lead("updated_date").over(asset_day_window()).alias("next_date"),
            F.array(*map(dropout_label, range(active_days))).alias("outcomes"),
            _feature_array(
                trend("volume", 3),
                trend("volume", 7),
                trend("price", 3),
                clip(
                    _rolling_mean("volume", -2, 0) - _rolling_mean("cap", -2, 0),
                    -8.0,
                    0.0,
                ),
                F.count("*").over(asset_day_window().rangeBetween(-6, 0)),
            ),
        )
        .select("*", F.posexplode("outcomes").alias("idle", "dropped_out"))
        .filter(F.isnull("next_date") | (as_of_date < F.col("next_date")))
        .select(
            "id",
            "dropped_out",
            F.datediff(days_before_latest(valid_df, horizon), as_of_date).alias(
                "days_to_cut"
            ),
            F.array_append("features", F.col("idle").cast("double")).alias("features"),
        )
        .filter(f"days_to_cut = 0 OR days_to_cut >= {horizon}")
    )
    train_df = samples.filter("days_to_cut > 0").withColumn(
        "label", F.col("dropped_out").cast("double")
    )
    test_df = samples.filter("days_to_cut = 0")

    num_samples, num_dropouts = train_df.agg(
        F.count("*"), F.count_if("dropped_out")
    ).first()
    if 0 < num_dropouts < num_samples:
        test_df = (
            LogisticRegression(regParam=_RIDGE_PENALTY).fit(train_df).transform(test_df)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((num_dropouts + 1) / (num_samples + 2))
    return test_df.select("id", "dropped_out", risk.alias("risk"))
