"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and runs over the credit
tables registered as views under their own names. The test suite compares
the Spark jobs with these statements; they are not used by the jobs.
"""

from __future__ import annotations

from importlib import resources


def library_sql() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
