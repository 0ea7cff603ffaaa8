"""DuckDB SQL stating what some jobs return, over the tables registered as views by name.

The SQL files beside this module are used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Every SQL statement in the ``sql`` folder, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
