"""DuckDB reference queries that independently validate the jobs' results on small datasets.

Each ``sql/<name>.sql`` next to a job is a single SELECT over the recorded tables. It can reference
any other statement by name as if it were a table. The queries favour readability over performance.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    dependencies = [
        relation
        for relation in _RELATION_PATTERN.findall(_load_statements()[name])
        if relation in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dependency in dependencies
                    for cte in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a query with its dependencies as CTEs, requiring only views of the recorded tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
