"""Load the reference DuckDB SQL used to cross-check query results.

A query's reference SQL is the ``.sql`` file of the same name next to its module. A ``$name`` placeholder expands to
the subquery in ``sources/name.sql``, which reads one of the inputs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL over views named after the inputs, or None if the query has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        _expand_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def _expand_subqueries(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        return f"(\n{_expand_subqueries((files('lyceum.sources') / f'{match[1]}.sql').read_text(encoding='utf-8'))})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
