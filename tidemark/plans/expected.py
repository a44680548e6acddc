"""Expected results stated as SQL over the raw tables.

Each ``sql/<query>.sql`` file states what the job of the same name returns,
written independently of the DataFrame code in plain SQL (DuckDB dialect)
over views named after the raw tables. Tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have an SQL statement of their result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
