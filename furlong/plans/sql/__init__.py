"""Reference implementations of the jobs in plain DuckDB SQL.

The tests compare each job with the SQL file of the same name. The queries favour readability over
scalability. Two comment directives let files build on each other:

``-- uses: a, b``
    makes the results of other files available as CTEs.
``-- include: a``
    inlines the full query of another file, which then reads the tables of the enclosing scope.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__)


def names() -> list[str]:
    """Return the sorted names of the available queries."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_DIR.joinpath(f"{name}.sql").read_text("utf-8")
    ctes = {}
    for line in re.findall(r"-- uses: (.+)", sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    ctes[name] = re.sub(
        r"-- include: (.+)", lambda match: f"FROM ({build_query(match[1])})", sql
    )
    return ctes


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
