"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file is written in the DuckDB dialect against the six
tables registered as views under their own names. It states what the query
returns independently of the Spark plan, and the test suite compares the
two on real data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
