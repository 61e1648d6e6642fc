"""Reference DuckDB queries for two of the jobs, written against a ``documents`` view."""

from importlib.resources import files


def load_sql_query(job_name: str) -> str:
    """Load the reference query for ``exact_duplicate_groups`` or ``passage_removals``."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
