"""Binary search over literal arrays."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName, as_column


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal from a single string to avoid one JVM call per element."""
    text = " ".join(map(str, values))
    return (F.split(F.lit(text), " ") if text else F.array()).cast(
        f"array<{element_type}>"
    )


def count_at_most(boundaries: Sequence[float], value: ColumnOrName) -> Column:
    """Count the sorted boundaries that are <= `value` using binary search. Null returns zero."""
    return F.aggregate(
        literal_array(_steps(boundaries), "int"),
        F.lit(0),
        _make_search_step(boundaries, value),
    )


def with_count_at_most(
    df: DataFrame, output_col: str, boundaries: Sequence[float], value: ColumnOrName
) -> DataFrame:
    """Add `count_at_most` using one projection per step, which is much faster thanks to codegen.

    Use it before a window or an aggregation: a filter on the result would inline all the steps.
    """
    search_step = _make_search_step(boundaries, value)
    count = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for step in _steps(boundaries):
        df = df.withColumn(output_col, search_step(count, step))
    return df


def _steps(boundaries: Sequence[float]) -> list[int]:
    return [2**bit for bit in reversed(range(len(boundaries).bit_length()))]


def _make_search_step(boundaries: Sequence[float], value: ColumnOrName) -> Callable:
    boundary_array, value = literal_array(boundaries, "double"), as_column(value)

    def search_step(count: Column, step: Column | int) -> Column:
        candidate = count + step
        return F.when(
            F.try_element_at(boundary_array, candidate) <= value, candidate
        ).otherwise(count)

    return search_step
