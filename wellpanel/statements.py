"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The queries use plain windows, joins and aggregates and are not optimized for scale. They serve as a
concise specification of each result, and as a cross-check on any data that fits on one machine.
"""

from importlib.resources import files

_SQL_FOLDERS = (files("wellpanel.plans") / "sql", files("wellpanel.streaming") / "sql")
_SHARED_CTE_FILE = "cleaned_inputs"


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query for their full result."""
    names = {
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_FOLDERS
        for entry in sql_dir.iterdir()
    }
    return sorted(names - {_SHARED_CTE_FILE})


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_cleaned_inputs_ctes(_read_sql_file(job_name))


def with_cleaned_inputs_ctes(query: str) -> str:
    """Prepend the CTEs from ``cleaned_inputs.sql`` to a query that references them."""
    return f"{_read_sql_file(_SHARED_CTE_FILE)}\nSELECT * FROM (\n{query}\n)"


def _read_sql_file(name: str) -> str:
    for sql_dir in _SQL_FOLDERS:
        if (sql_dir / f"{name}.sql").is_file():
            return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    raise ValueError(f"No SQL statement is called {name!r}")
