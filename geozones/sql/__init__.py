"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each file reads the input tables as views named osm_elements, extract_docs,
node_changes and regions.  Tests run them with DuckDB and compare the results
with the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of `<name>.sql`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
