"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one report over the raw tables registered as views under
their own names; the test suite compares the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
