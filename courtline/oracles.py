"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each `sql/<job>.sql` file reads the landed tables as views named after the
tables and computes the job's result independently of the Spark code. The
tests compare the jobs against it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
