"""Predefined queries that run every report and job against a directory of landed tables.

Each query is a function `(spark, data_dir)` that returns a DataFrame. The directory is never modified:
jobs that write use a new database in scratch space, and their results are read back from there.

Where a query can be expressed in plain SQL, `sql/<query>.sql` holds the DuckDB equivalent. Those files
document the queries, and the tests check the query results against them.
"""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "dashboard",
    "crawl",
    "loading",
    "upkeep",
    "reports",
    "quality",
    "streams",
    "models",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _read_sql_files(*folder: str) -> dict[str, str]:
    entries = resources.files(__name__).joinpath(*folder).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each `$name` placeholder with the fragment in `sql/shared/name.sql`."""
    fragments = _read_sql_files("sql", "shared")
    template = Template(sql)
    placeholders = [name for name in template.get_identifiers() if name in fragments]
    return template.safe_substitute(
        {name: expand_sql(fragments[name]) for name in placeholders}
    )


def sql_definitions() -> dict[str, str]:
    """Return the expanded SQL for each query that has a SQL file, keyed by name."""
    return {
        name: expand_sql(sql) for name, sql in sorted(_read_sql_files("sql").items())
    }
