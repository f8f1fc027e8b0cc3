"""Reference SQL definitions used to validate job output.

Each ``sql/<name>.sql`` file next to a job defines its expected result in DuckDB SQL and is not
optimized for scale. It references raw tables and other definitions by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def sql_definition(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build a single SQL statement for the named definition, with its dependencies as CTEs."""
    files = {
        file.stem: file
        for path in (*_SQL_DIRS, *extra_dirs)
        for file in path.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
