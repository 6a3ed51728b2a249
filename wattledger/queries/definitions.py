"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favour readability over scalability, and the tests compare the Spark results
against them. A first line such as `-- uses: host_energy, other as alias` declares the other
definitions that a file reads as tables.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


@cache
def sql_files() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    topic_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for topic_dir in topic_dirs
        for entry in topic_dir.iterdir()
        if entry.name.endswith(".sql")
    }


def load_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes `name` from views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(definition_name: str, alias: str) -> None:
        sql = sql_files()[definition_name]
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.split()[0], dependency.split()[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    cte_clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
