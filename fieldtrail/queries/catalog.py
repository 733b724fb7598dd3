"""Look up queries and their equivalent DuckDB statements by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import queries

Query = Callable[[SparkSession, str], DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    subpackages = [
        module.name for module in iter_modules(queries.__path__) if module.ispkg
    ]
    modules = [
        import_module(f"{queries.__name__}.{subpackage}") for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_duckdb_statement(name: str) -> str:
    """Build a self-contained statement over the input tables from the named ``.sql`` file.

    A file's ``-- uses:`` line lists the other files it depends on, which are included as CTEs.
    """
    ctes = [
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def build_duckdb_statements() -> dict[str, str]:
    """Build the DuckDB statement for every query that has a ``.sql`` file."""
    return {
        name: build_duckdb_statement(name)
        for name in get_all_queries()
        if name in _read_sql_files()
    }


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(queries.__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
