"""Job registry: maps job names to the public functions of every ``jobs`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans.collection",
    "plans.sales",
    "plans.listings",
    "plans.quality",
    "plans.market",
    "plans.neighbourhood",
    "plans.accounts",
    "plans.pricing",
    "plans.monitoring",
    "streaming",
    "sources",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the modules, keyed by name.

    Each job takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame.
    """
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all property-market and service jobs, keyed by name."""
    return discover_jobs(
        *(import_module(f"arpent.{package}.jobs") for package in _PACKAGES)
    )
