"""DuckDB reference queries that define each plan's expected output, over views named after the feed tables.

The queries favour easily verified correctness over performance and share no code with the plans.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Load a SQL file from this package, recursively replacing each ``$other`` with ``other.sql`` in parentheses."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.safe_substitute(
        {
            identifier: f"(\n{load_sql(identifier)})"
            for identifier in template.get_identifiers()
        }
    )
