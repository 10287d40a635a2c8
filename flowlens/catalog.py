"""Discovers the package's queries and the reference SQL used to test their results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

import flowlens

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = ("jobs", "models", "plans", "steps", "streaming")
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def find_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions over the gateway tables, keyed by name."""
    queries = {}
    for module in _iter_query_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def _iter_query_modules() -> Iterator[ModuleType]:
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"flowlens.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def find_sql_files() -> dict[str, Path]:
    """Return the package's ``.sql`` files by stem. Most are next to the query of the same name."""
    return {path.stem: path for path in Path(flowlens.__file__).parent.rglob("*.sql")}


def build_expected_sql(name: str) -> str:
    """Build the DuckDB reference SQL for ``name``, assuming default arguments and a UTC session.

    Input tables are referenced by name. A ``-- Uses:`` line lists the SQL files that a file depends
    on, which are prepended as CTEs.
    """
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{build_expected_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
