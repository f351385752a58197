"""Reference SQL definitions of the jobs, not optimized for scale.

Each ``sql/<name>.sql`` file next to a job is a single DuckDB query over the shop's raw tables and
the other definitions. Tests compare the Spark jobs against these queries.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definitions() -> list[str]:
    return list(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return a self-contained query for the definition ``name``."""
    return prepend_definitions(f"SELECT * FROM {name}")


def prepend_definitions(query: str) -> str:
    """Prepend a CTE for each definition that ``query`` depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in dependencies:
                cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                dependencies[name] = cte_sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in dependencies.items()
    )
    return f"WITH {ctes}\n{query}" if dependencies else query
