"""Reference SQL (DuckDB dialect) stating what each exact query returns.

One file per query, named after it.  The tests run these statements over the
same tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
