"""DuckDB SQL stating the results of the jobs that SQL can express.

One file per job, named after it. The tests run each file over the same stored tables
(registered as views under their table names) and compare its rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
