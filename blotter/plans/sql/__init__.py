"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file computes one query's result from the raw input tables,
registered as views under their table names.  The tests run these
statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
