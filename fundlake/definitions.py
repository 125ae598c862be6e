"""Reference SQL definitions of each job's output.

Each is stored next to its job as ``<name>.sql`` and uses the DuckDB dialect and the landing zone's table names.
They are brute-force queries, not meant to scale, that the tests compare job results against.
A ``{{name}}`` placeholder inlines another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_definitions(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its definition as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", sql)


def definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))
