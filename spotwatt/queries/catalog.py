"""Catalog of the built-in batch queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotwatt.queries import features, feeds, history, monitoring, scoring, training


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (feeds, history, features, scoring, training, monitoring)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def describe() -> str:
    """Return one line per query, with its name and docstring."""
    return "\n".join(
        f"{name:25}{function.__doc__}" for name, function in discover_queries().items()
    )
