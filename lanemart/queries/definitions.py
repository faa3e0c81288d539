"""DuckDB SQL definitions of the queries, over views named after the source tables.

The ``-- uses:`` directives at the top of a SQL file list the files it depends on. A
``-- with: old => new`` directive overrides a setting in those files, for queries that use
non-default rules.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WITH_PATTERN = re.compile(r"^-- with: (.+) => (.+)$", re.MULTILINE)


def build_query_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for ``query_name``."""
    statement = prepend_ctes(f"SELECT * FROM {query_name}", query_name)
    for old, new in _WITH_PATTERN.findall(statement):
        statement = statement.replace(old, new)
    return statement


def prepend_ctes(statement: str, *cte_names: str) -> str:
    """Prepend CTEs for ``cte_names`` and their transitive dependencies to ``statement``."""
    cte_bodies: dict[str, str] = {}

    def add_cte(name: str) -> None:
        body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for dependency in " ".join(_USES_PATTERN.findall(body)).split():
            if dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[name] = body

    for name in cte_names:
        add_cte(name)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in cte_bodies.items())
    return f"WITH {cte_sql}\n{statement}"
