"""Transformations from raw records to the history schema. None of them drops or merges rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.series import array_mean
from quotemill.functions.times import parse_instant, written_date
from quotemill.schema import HISTORY, SPARKLINE_PRICES, TIME_FIELDS


def summarise_sparkline(
    records: DataFrame, prices: str = SPARKLINE_PRICES
) -> DataFrame:
    """Replace the nested price array with its mean, maximum and minimum."""
    price_stats = {
        "avg_7d": array_mean(prices),
        "max_7d": F.array_max(prices),
        "low_7d": F.array_min(prices),
    }
    return records.withColumns(price_stats).drop(prices.partition(".")[0])


def derive_date(records: DataFrame, text: str = "last_updated") -> DataFrame:
    """Add `updated_date`, parsed from the raw timestamp string. Must run before `cast_times`."""
    return records.withColumn("updated_date", written_date(text))


def cast_times(records: DataFrame, columns: Sequence[str] = TIME_FIELDS) -> DataFrame:
    """Parse string columns as timestamps. Unparseable values become null."""
    return records.withColumns({column: parse_instant(column) for column in columns})


def history_columns(records: DataFrame, *extra: str) -> DataFrame:
    """Select the available history columns in schema order, followed by the `extra` columns."""
    available_cols = set(records.columns)
    return records.select(
        *(name for name in HISTORY.names if name in available_cols), *extra
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten the nested ROI and sparkline structs into top-level columns."""
    nested_fields = {
        "roi_currency": F.col("roi.currency"),
        "roi_percentage": F.col("roi.percentage"),
        "roi_times": F.col("roi.times"),
        "sparkline_prices": F.col(SPARKLINE_PRICES),
    }
    return records.withColumns(nested_fields).drop("roi", "sparkline_in_7d")
