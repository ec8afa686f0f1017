"""Reference SQL for cross-checking the results of the Spark jobs.

Each package stores DuckDB SQL for its queries in its ``sql`` directory. The SQL favors clarity
over scalability and expects each raw table to be registered as a view of the same name.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(_read_sql_files())


def build_duckdb_sql(name: str) -> str:
    """Build a standalone statement for the named query, with its ``uses`` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql, ctes = _read_sql_files()[name], {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {name: sql}


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = (
        package / "sql" for package in files("rosterlake").iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
