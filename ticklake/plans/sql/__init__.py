"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named after the query it states, runs over the tables
registered as views under their own names, and is used to check the Spark
jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (_HERE / f"{name}.sql").read_text()
