"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The queries use the simplest approach, such as comparing all pairs, and share no code with the
jobs. That makes them a readable specification of each result and an independent test oracle. A
file may start with `-- uses: a, b` to include other files as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return a self-contained query for the named result, with its dependencies as CTEs."""
    queries: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        queries[query_name] = sql

    load_with_dependencies(name)
    main_query = queries.pop(name)
    if not queries:
        return main_query
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"
