"""Reference SQL for queries whose result SQL can state exactly.

Each statement lives in ``sql/<query>.sql`` beside the jobs and is written for
DuckDB over the input tables registered as views under their names.  Tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
