"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file reads the tables as views named after them and returns the query's
columns.  Tests run the SQL with DuckDB over the same parquet files and compare results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
