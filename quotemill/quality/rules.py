"""Validation rules for raw records, as predicates shared by batch and streaming jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from quotemill.functions.numbers import is_missing
from quotemill.functions.times import is_unreadable, parse_instant

# Required metrics, in the order in which validation failures are reported.
CRITICAL_COLUMNS = (
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "total_supply",
)

# Columns whose names contain one of these keywords hold deltas, which can be negative.
CHANGE_COLUMN_KEYWORDS = ("change", "percentage")


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_non_negative(columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Check that all columns are non-negative. Null fails; NaN passes, as Spark orders it last."""
    return _all_of(F.col(column) >= 0 for column in columns)


def all_present(columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Check that no column is null or NaN."""
    return _all_of(~is_missing(column) for column in columns)


def volume_below_cap() -> Column:
    """Check that daily trading volume is below market cap; a higher volume suggests bad data."""
    return F.col("total_volume") < F.col("market_cap")


def has_valid_metrics(columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Check all three metric rules. Never null, so its negation selects all failing rows."""
    return (
        all_present(columns)
        & all_non_negative(columns)
        & volume_below_cap().eqNullSafe(True)
    )


def is_valid() -> Column:
    """Check that a raw record has valid metrics and a parseable or missing `last_updated`."""
    return has_valid_metrics() & ~is_unreadable("last_updated")


def keyed_quotes(records: DataFrame) -> DataFrame:
    """Parse `last_updated` and return the valid records with a non-null id and timestamp."""
    parsed_df = records.withColumn("last_updated", parse_instant("last_updated"))
    return parsed_df.filter(has_valid_metrics()).dropna(subset=["id", "last_updated"])


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid raw records with the `reason` and `failed_column` of the first failed rule."""
    violations = [
        (is_unreadable("last_updated"), "bad_time", "last_updated"),
        *((is_missing(column), "missing_value", column) for column in CRITICAL_COLUMNS),
        *((F.col(column) < 0, "negative_value", column) for column in CRITICAL_COLUMNS),
        (~volume_below_cap(), "volume_not_below_cap", "total_volume"),
    ]
    error_columns = {
        "reason": F.coalesce(
            *(F.when(condition, reason) for condition, reason, _ in violations)
        ),
        "failed_column": F.coalesce(
            *(F.when(condition, column) for condition, _, column in violations)
        ),
    }
    return records.filter(~is_valid()).withColumns(error_columns)


def level_columns(schema: StructType) -> list[str]:
    """Return the sorted names of top-level double and long columns that hold levels, not deltas."""
    return sorted(
        field.name
        for field in schema
        if isinstance(field.dataType, (DoubleType, LongType))
        and not any(keyword in field.name for keyword in CHANGE_COLUMN_KEYWORDS)
    )
