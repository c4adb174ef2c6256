"""Predefined queries over a directory of exported tables.

Each query takes (spark, data_dir) and returns a DataFrame without modifying that directory.
Queries that run a job use their own temporary lake under the shared directory set by
`spark.checkpoint.dir`. Modules ending in `_sql` contain the equivalent DuckDB SQL, which the tests
use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingestion",
    "statistics",
    "positions",
    "selfplay",
    "training",
    "models",
    "registry",
    "tracking",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
