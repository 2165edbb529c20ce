"""Discovery of the built-in dataset queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "transform",
    "quality",
    "analytics",
    "changes",
    "learning",
    "plans",
)


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_queries() -> dict[str, Query]:
    """Discover the queries in each package's `queries` module."""
    return collect_queries(
        *(import_module(f"vitrine.{package}.queries") for package in _PACKAGES)
    )
