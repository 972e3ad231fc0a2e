"""Reference SQL (DuckDB dialect) stating what deterministic queries return.

Each file in ``quarry/plans/sql`` is a brute-force statement of one query
over the raw tables registered as views under their own names. The tests
run it in DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
