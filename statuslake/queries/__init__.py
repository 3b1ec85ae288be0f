"""Named reports and jobs over a data folder.

Each function takes ``(spark, root)``, where ``root`` holds the Parquet tables
``statuses``, ``status_lines``, ``search_hits`` and ``run_log_lines``, and
returns a DataFrame.  Jobs that write tables do so under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# The run time stamped into flat tables by the reports below (UTC).
RUN_TS = "2025-11-01 00:00:00"


def reference_sql(name: str) -> str | None:
    """SQL (DuckDB dialect, over views named like the tables) stating what a
    report returns, when it can be stated in SQL."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
