"""Reference SQL that defines each job's expected output, in the DuckDB dialect.

The queries are written for clarity rather than scale. They share no code with the jobs, so they serve as test oracles.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def read_job_sql(job: Callable) -> str | None:
    """Return the query in ``<job name>.sql`` next to the job's module, or None if the file does not exist.

    The query reads the raw tables as views named after their files, and may use the views in ``cleaned_tables.sql``.
    """
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    views_sql = (files("tidemark.rentals") / "cleaned_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
