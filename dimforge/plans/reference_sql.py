"""Independent DuckDB statements of what some jobs return.

Each ``<job>.sql`` file beside the job modules states, in plain SQL over the
raw tables (registered as views under their table names), the rows a job must
produce.  The test-suite runs both and compares them; they are written in a
different shape from the Spark plans on purpose.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
