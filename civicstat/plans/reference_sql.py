"""Reference SQL of the queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL what the query of the same
name returns, over views named after the raw tables.  The files are written
for DuckDB, so tests can compare the Spark result with a second engine.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
