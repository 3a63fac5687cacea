"""Reference SQL for the named jobs, for checking them with another engine.

Each ``sql/<name>.sql`` states in plain SQL what the job of the same name in
:mod:`sparselearn.plans.queries` returns, over views named after the tables.
Iterative jobs are unrolled.  The test suite runs these in DuckDB and
compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a reference query."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
