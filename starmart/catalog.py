"""All the ready-made queries: functions of a session and the folder of an export."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "quality", "analytics", "graph", "models", "extracts")


def all_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module, by name."""
    modules = [import_module(f"starmart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
