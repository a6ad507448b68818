"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries import (
    corrections,
    dimensions,
    facts,
    harmonisation,
    indicators,
    loading,
    models,
    networks,
    quality,
    streams,
)

_MODULES = (
    harmonisation,
    facts,
    dimensions,
    loading,
    corrections,
    streams,
    quality,
    indicators,
    networks,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
