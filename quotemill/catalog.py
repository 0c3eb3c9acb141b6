"""Catalog of built-in queries: the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "rankings",
    "market",
    "timeseries",
    "models",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return queries by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
