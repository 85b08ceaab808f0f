"""Discovery of named queries: functions that require only a session and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "audits", "reports", "models", "streaming")

# ``raw_dir`` must point to a raw zone; ``location`` may point to a raw zone or a warehouse.
_QUERY_SIGNATURES = (["spark", "raw_dir"], ["spark", "location"])


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries keyed by name, in package order."""
    queries = {}
    for package in (import_module(f"tillhouse.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if query.__module__ == module_info.name and _is_query(query)
            }
    return queries


def supports_warehouse(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query can run against a stored warehouse as well as a raw zone."""
    return "location" in inspect.signature(query).parameters


def run_query(spark: SparkSession, name: str, location: str, today: date) -> DataFrame:
    """Run a query by name, passing ``today`` if the query accepts it."""
    query = discover_queries()[name]
    accepts_today = "today" in inspect.signature(query).parameters
    return (
        query(spark, location, today=today) if accepts_today else query(spark, location)
    )


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params in _QUERY_SIGNATURES
        and signature.return_annotation == "DataFrame"
    )
