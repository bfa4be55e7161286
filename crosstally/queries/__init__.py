"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that write data use a fresh scratch directory and return what they read back, so
``data_dir`` is never modified. The ``*_sql`` modules provide equivalent DuckDB SQL as an
independent check: each SQL constant is named after its query, in uppercase.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from crosstally.queries import (
    alarms,
    alerts,
    ingest,
    quality,
    reconciliation,
    reports,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    storage,
    quality,
    reports,
    reconciliation,
    alerts,
    alarms,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
