"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each is a .sql file next to its job and named after it. They are written for clarity rather than
scale, share no logic with the jobs, and provide the expected results for the tests.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_job_statement(job: Callable[..., object]) -> str | None:
    """Return the job's reference query over views of the input tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (query_file := files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    views_file = files("alertloom.sources") / "decoded_inputs.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
