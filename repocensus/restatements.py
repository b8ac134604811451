"""DuckDB reference queries for cross-checking the results of the Spark jobs.

The queries are stored in the ``sql`` directories next to the jobs and read the input tables as views. A query
declares its dependencies on other queries in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")


def _load_sql_files() -> dict[str, str]:
    entries = (
        entry
        for sql_dir in _SQL_DIRS
        for entry in files(__package__).joinpath(sql_dir).iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def list_query_names() -> list[str]:
    return sorted(_load_sql_files())


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, including its dependencies as CTEs."""
    queries, ctes = _load_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)", queries[cte_name], re.MULTILINE)),
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
