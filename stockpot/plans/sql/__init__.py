"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

``NAME.sql`` implements the query of that name. A ``-- uses: a, b`` line includes other files as
common table expressions (CTEs); files under ``shared`` are used only as includes.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Build a self-contained SQL statement that reads views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
