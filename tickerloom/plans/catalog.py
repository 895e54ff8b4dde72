"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    comovement,
    dashboard,
    feed,
    files,
    learning,
    signals,
    streams,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    files,
    feed,
    warehouse,
    dashboard,
    trends,
    signals,
    comovement,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
