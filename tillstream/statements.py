"""Reference SQL that defines each job's expected result.

Next to each job's module is ``<job name>.sql``, a short DuckDB query that specifies the job's
output and is not meant to scale. Tests compare the two results. A first line of ``-- with: a, b``
lists other statements to prepend as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCIES_PATTERN = re.compile(r"\A-- with: (.+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    header = _DEPENDENCIES_PATTERN.match(sql)
    if not header:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{statement(dep)})" for dep in header[1].split(", "))
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
