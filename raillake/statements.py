"""Reference queries in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each ``sql/<name>.sql`` next to a job selects from the raw tables and from other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str, raw_rows: str = "trip_exports") -> str:
    """Build a standalone query with its dependencies as CTEs. ``raw_rows`` names the table or statement to clean."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            _SQL_FILES[cte_name]
            .read_text(encoding="utf-8")
            .replace("FROM raw_rows", f"FROM {raw_rows}")
        )
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
