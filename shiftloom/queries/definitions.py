"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favor clarity over scalability, and the tests validate the Spark queries against
them. ``sql/<name>.sql`` reads the input tables by name, and may also read the results of other
files declared as dependencies in a ``-- uses:`` line. Names that start with an underscore are
shared CTEs rather than standalone queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each defined query, keyed by query name."""
    sources = {
        path.stem: path.read_text("utf-8") for path in sorted(_SQL_DIR.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sources[name])
            for dep in line.split(", ")
        ]
        return [*(cte for dep in deps for cte in resolve_dependencies(dep)), name]

    def build_statement(name: str) -> str:
        ctes = [
            f"{cte} AS (\n{sources[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sources if not name.startswith("_")}
