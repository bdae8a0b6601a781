"""Registry of the built-in jobs and reports, used by the CLI and by tests that cover all of them."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "dimensions",
    "exchange",
    "billing",
    "commercial",
    "invoicing",
    "fleet",
    "demand",
    "scorecard",
    "operations",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    modules = (
        import_module(f"forecourt.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
