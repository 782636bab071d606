"""Finding the named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "cleaning",
    "plans",
    "quality",
    "reports",
    "customers",
    "changes",
    "streaming",
    "models",
    "synthetic",
)

Query = Callable[..., DataFrame]


def discover_queries(*packages: str) -> dict[str, Query]:
    """The queries of ``packages``, or of all, by name. Each takes a session and a data folder."""
    modules = [
        import_module(f"tillbook.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
