"""DuckDB reference queries over the input tables. The tests compare each job's output with its reference query.

The queries favour readability over performance. ``{{name}}`` is a placeholder for the subquery in
``name.sql``.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement with all subqueries expanded."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", sql)
