"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries in `sql/` favor clarity over scalability, so they use expensive joins and full-table
sorts freely. The tests compare each job's output with the result of its reference query.

In a query, `{{name}}` includes the file `sql/parts/name.sql`, and `{{name:text}}` includes that
file with `text` substituted for `$1`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::([^{}]*))?\}\}")


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def expected_sql(job_name: str) -> str:
    return _expand_includes((_SQL_DIR / f"{job_name}.sql").read_text())


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match) -> str:
        fragment = (_SQL_DIR / "parts" / f"{match[1]}.sql").read_text()
        return f"({_expand_includes(fragment.replace('$1', match[2] or ''))})"

    return _INCLUDE_PATTERN.sub(render_include, sql)
