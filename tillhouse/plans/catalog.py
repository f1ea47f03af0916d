"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    customers,
    dashboard,
    deliveries,
    models,
    quality,
    receipts,
    recommendations,
    segments,
)

_MODULES = (
    models,
    deliveries,
    customers,
    dashboard,
    quality,
    receipts,
    segments,
    recommendations,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
