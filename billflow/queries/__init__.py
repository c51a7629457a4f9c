"""Named queries: functions that take a SparkSession and a directory of Parquet tables.

Queries never modify the input directory. A query that writes, such as a load, initializes its own
store from the tables in the shared workspace and reads its results from that store.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "files",
    "records",
    "loads",
    "upkeep",
    "classification",
    "dictionary",
    "reports",
    "suggestions",
    "streams",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
