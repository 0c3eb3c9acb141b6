"""Column expressions that run in the JVM and are independent of the session time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reuses it."""
    return F.transform(F.array(value), func)[0]
