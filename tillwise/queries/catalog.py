"""Look up predefined queries and their reference SQL by name."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    "loading",
    "audits",
    "reports",
    "dashboards",
    "customers",
    "clustering",
    "forecasting",
    "merging",
    "live",
    "estimates",
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{group}") for group in GROUPS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )
