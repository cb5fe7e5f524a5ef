"""Reference SQL statements for the jobs, in the DuckDB dialect.

Each job with an exact result has a `.sql` file next to it. The query favors simplicity over
scalability, and the tests compare the job's output against it. A first line of `-- uses: a, b`
includes statements `a` and `b` as CTEs. `(<a>)` inlines the full query for `a` as a subquery, so
that it can run against other tables that shadow the input table names.
"""

import re
from functools import cache
from pathlib import Path

_INLINE_REFERENCE_PATTERN = re.compile(r"\(<(\w+)>\)")
_USES_DIRECTIVE_PATTERN = re.compile(r"-- uses: (.+)\n")


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including helpers."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, expanding dependencies and inline references."""
    ctes = [
        f"{dependency} AS (\n{_load_sql_files()[dependency]})"
        for dependency in _resolve_dependencies(name)
    ]
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INLINE_REFERENCE_PATTERN.sub(
        lambda match: f"({build_statement(match[1])})", sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_DIRECTIVE_PATTERN.match(_load_sql_files()[name])
    dependencies = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
