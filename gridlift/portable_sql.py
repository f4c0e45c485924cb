"""Reference DuckDB SQL queries for validating job results against another engine.

The queries are stored in the ``sql`` directories next to the jobs and expect each input table as a view. They favour
readability over performance. A ``$name`` placeholder expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("gridlift.plans", "gridlift.streaming")


def _find_sql_files() -> dict[str, Traversable]:
    entries = (
        entry for package in _PACKAGES for entry in (files(package) / "sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry
        for entry in entries
        if entry.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a query with this name exists."""
    return name in _find_sql_files()


def portable_sql(name: str) -> str:
    """Return the named query with its placeholders recursively expanded into subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{portable_sql(match[1])}\n)", template
    )
