"""Registry of the batch queries available to the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "warehouse",
    "uploads",
    "quality",
    "history",
    "performance",
    "people",
    "stores",
    "models",
)


def discover_batch_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module. All take ``(spark, data_dir)``."""
    queries = {}
    for package in PACKAGES:
        queries |= get_public_functions(import_module(f"rosterlake.{package}.queries"))
    return queries


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
