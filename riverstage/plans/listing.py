"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riverstage.plans import (
    acquisition,
    catalogue,
    dashboard,
    dimensions,
    integrity,
    levels,
    live,
    loading,
    models,
    network,
    quality,
    snapshots,
    thresholds,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    catalogue,
    acquisition,
    dimensions,
    loading,
    integrity,
    levels,
    thresholds,
    dashboard,
    quality,
    snapshots,
    network,
    models,
    live,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
