"""Independent DuckDB SQL reference implementations of the named queries.

The SQL favors readability over speed. Tests compare each query with the statement of the same name. A file
can select from other files as if they were tables by declaring them in a line that starts with `-- uses:`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
