"""DuckDB reference queries used to verify the Spark jobs independently.

``NAME.sql`` reimplements the query of that name over the input tables. It may reference the
CTEs in ``shared/`` as if they were tables.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return the available SQL statements by query name, with their shared CTEs prepended."""
    shared_ctes = _read_sql_files(files(__name__) / "shared")
    return {
        name: _prepend_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(files(__name__)).items()
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in sql_files
        )
    )


def _prepend_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    definitions = [
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(_resolve_cte_dependencies(sql, shared_ctes))
    ]
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{sql})"
        if definitions
        else sql
    )


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that ``sql`` depends on, each after its own dependencies."""
    referenced = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in shared_ctes
    ]
    return [
        dep
        for name in referenced
        for dep in (*_resolve_cte_dependencies(shared_ctes[name], shared_ctes), name)
    ]
