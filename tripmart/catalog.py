"""Catalog of built-in queries and the reference SQL that defines their expected results.

A query is a function ``NAME_query(spark, data_dir)`` defined next to its implementation. Where
the result can be expressed in SQL, ``sql/NAME.sql`` in the same package defines it for DuckDB,
with the input tables as views. In these files, ``$other`` expands to ``other.sql`` as a subquery,
and ``$other(name)`` also substitutes the table ``name`` for its ``{input}`` placeholder.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("sources", "plans", "quality", "analytics", "models", "streaming")

_SQL_REFERENCE_PATTERN = re.compile(r"\$(?P<name>[a-z_]+)(?:\((?P<input>[a-z_]+)\))?")


@cache
def queries() -> dict[str, Query]:
    """Discover all queries and return them by name, in package and module order."""
    registry = {}
    for package in PACKAGES:
        package_path = importlib.import_module(f"tripmart.{package}").__path__
        for module_info in pkgutil.iter_modules(package_path, f"tripmart.{package}."):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.endswith("_query") and inspect.isfunction(member):
                    registry[name.removesuffix("_query")] = member
    return registry


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def resolve_definition(name: str) -> str:
    """Return the SQL definition of ``name`` with all references expanded recursively."""

    def expand_reference(match: re.Match) -> str:
        sql = resolve_definition(match["name"])
        return (
            f"(\n{sql.replace('{input}', match['input']) if match['input'] else sql})"
        )

    return _SQL_REFERENCE_PATTERN.sub(expand_reference, _load_sql_files()[name])


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(f"tripmart.{package}") / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
