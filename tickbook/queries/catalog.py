"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickbook.queries import (
    calendar,
    loading,
    models,
    options,
    prices,
    quality,
    reads,
    rollups,
    storage,
    streams,
)

MODULES = (
    rollups,
    reads,
    loading,
    storage,
    calendar,
    quality,
    prices,
    options,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
