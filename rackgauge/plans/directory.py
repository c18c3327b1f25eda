"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rackgauge.plans import (
    alerts,
    faults,
    ingest,
    lake,
    learning,
    lookups,
    quality,
    reports,
    series,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    alerts,
    lake,
    topic,
    reports,
    lookups,
    quality,
    faults,
    series,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
