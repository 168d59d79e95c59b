"""Loader for the SQL statements stored alongside the jobs."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named DuckDB statement, ready to run against views of the source tables."""
    return with_dependencies(statement_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the statements named in `-- uses:` lines as common table expressions."""
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
