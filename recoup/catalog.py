"""Registry of named queries: functions that take a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "sources",
    "ledgers",
    "reports",
    "incremental",
    "streaming",
    "audits",
    "analytics",
    "models",
)


def queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``queries`` module by name (default: all areas)."""
    modules = [import_module(f"recoup.{area}.queries") for area in areas or AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
