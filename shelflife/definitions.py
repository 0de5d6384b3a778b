"""Reference SQL definitions of the queries, run in DuckDB against snapshot tables.

Each package stores them in its ``sql`` directory. They specify the expected results, favoring clarity over
scalability, and the tests compare the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on
other definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    resolved = {}
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for dependency in line.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: sql}


def is_defined(name: str) -> bool:
    return name in _SQL_FILES


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
