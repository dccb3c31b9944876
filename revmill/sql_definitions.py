"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each statement lives in the ``sql`` directory next to its report's code. They favour clarity over
scalability, and the tests validate the Spark jobs against them. A ``-- uses: a, b`` line declares
dependencies on other statements, which the file can query as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


def build_report_sql(name: str) -> str:
    """Build a self-contained query over the source tables for the named report."""
    return with_dependencies(_load_statements()[name])


def get_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_load_statements())


def with_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in statement.splitlines():
        if line.startswith(DEPENDENCY_PREFIX):
            for name in line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return dependencies
