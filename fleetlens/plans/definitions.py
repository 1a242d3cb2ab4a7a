"""Reference SQL definitions of the job results, in the DuckDB dialect.

They specify what a job returns without regard to scalability, and the tests compare each job with its definition.
A ``$name`` placeholder expands to another definition as a subquery; the definitions in ``sql/shared`` are used
only this way.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def definition(name: str) -> str:
    """Load a definition and expand its placeholders. The query reads from views named after the input tables."""
    job_path = _SQL_DIR / f"{name}.sql"
    sql_path = job_path if job_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{definition(match[1])})",
        sql_path.read_text(encoding="utf-8"),
    )
