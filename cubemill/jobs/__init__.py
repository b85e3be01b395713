"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in :mod:`cubemill.sources.tables`. Jobs that persist data
write to ``output_dir`` (by default a temporary folder in the shared workspace) and read their
result back from it. Rerunning with the same folder resumes from the stored state.

If a job's result can be expressed in plain SQL, ``sql/<job>.sql`` provides an independent reference
query in DuckDB's dialect, against which the job is tested.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def has_job_sql(name: str, folder: Path = _SQL_FOLDER) -> bool:
    return (folder / f"{name}.sql").exists()


def load_job_sql(name: str, folder: Path = _SQL_FOLDER) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_shared_ctes((folder / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs for lines, trips and cube facts to a query."""
    ctes = (_SQL_FOLDER / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
