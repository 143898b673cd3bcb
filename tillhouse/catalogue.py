"""Discovery of named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "streaming",
    "plans",
    "quality",
    "history",
    "analytics",
    "graphs",
    "sketches",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name. Each takes a SparkSession and a data directory."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
