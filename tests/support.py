"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quotemill import schema
from quotemill.sources.tables import SCHEMAS
from quotemill.sqltext import get_query_sql


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_record(
    asset="a", at="2024-03-01T10:00:00Z", price=1.0, sparkline=None, **fields
) -> dict:
    """Build a raw record with valid defaults that the arguments can override."""
    return {
        "id": asset,
        "name": asset and asset.upper(),
        "last_updated": at,
        "current_price": price,
        "market_cap": 1000,
        "total_volume": 10.0,
        "circulating_supply": 10.0,
        "total_supply": 20.0,
        "sparkline_in_7d": None if sparkline is None else {"price": list(sparkline)},
        "source_file": "markets_2024-03-01_12-00-00.json",
        **fields,
    }


def make_observation(asset="a", at="2024-03-01T10:00", price=1.0, **fields) -> dict:
    """Build a history row with `updated_date` derived from its UTC timestamp."""
    timestamp = parse_utc(at) if isinstance(at, str) else at
    return {
        **make_record(asset, price=price),
        "last_updated": timestamp,
        "updated_date": timestamp and timestamp.date(),
        **fields,
    }


def make_arrow_table(rows: Iterable[dict], spark_schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_records_df(spark, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema.SNAPSHOTS), schema.SNAPSHOTS
    )


def make_history_df(spark, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema.HISTORY), schema.HISTORY)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, spark_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), spark_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override Spark session configuration and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, function: str):
    """Patch a function to raise `SimulatedCrash` and assert that it aborts the block."""
    with mock.patch.object(
        owner, function, side_effect=SimulatedCrash("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            # Load into DuckDB tables because Parquet statistics do not account for NaN.
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(query, spark, data_dir) -> None:
    """Assert that the query returns the same schema and rows as its reference SQL."""
    result = query(spark, str(data_dir))
    expected = run_sql(data_dir, get_query_sql(query))
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        str(_normalize_value(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_floats,
        [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
        str(row),
    )


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _values_match(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
