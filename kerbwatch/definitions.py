"""Reference SQL queries for the results of each job under its default settings.

The queries target DuckDB, read from views named after the input tables, and favour simplicity
over scalability. They provide an independent cross-check of the Spark code and a quick way to
verify a result locally.
"""

import re
from importlib.resources import files

_PACKAGES = ("kerbwatch.plans", "kerbwatch.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_definitions() -> set[str]:
    """Return the names of all results with a SQL definition, including intermediate results."""
    return set(_find_sql_files())


def build_sql_query(name: str) -> str:
    """Build a self-contained query for result ``name``, with its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _find_sql_files() -> dict:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }
