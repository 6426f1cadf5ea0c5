"""Reference SQL of the jobs whose result plain SQL states exactly.

Each ``sql/<job>.sql`` file computes, in DuckDB over the input tables registered as views
under their names, the rows its job must return. Tests compare every job with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
