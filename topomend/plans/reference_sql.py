"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes the result of the query of the same
name over views named after the tables. They are kept beside the queries as
an independent statement of the semantics, for tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
