"""Reference SQL definitions of selected corpus queries, in the DuckDB dialect."""

from __future__ import annotations

from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Return the query in ``sql/<name>.sql``, which references its input tables by name."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text("utf-8")
