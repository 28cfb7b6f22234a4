"""Reference DuckDB SQL that defines each query's expected result. Not optimized for scale.

The statements live in ``sql/`` next to each area's code, one file per result. A statement can
reference another by file name, and the dependency is prepended as a common table expression
(CTE). Tests compare the output of the Spark jobs against these queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def names() -> list[str]:
    """Return the names of all reference queries, including intermediate ones."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the SQL statement for the named query, with its dependencies as CTEs."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(sql: str) -> str:
    """Prepend a CTE for each named query that ``sql`` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]}\n)"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_sql_files()
    ]
    all_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    )
    return list(dict.fromkeys(all_deps))
