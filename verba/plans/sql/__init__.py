"""DuckDB reference SQL for jobs whose result SQL can state.

Each ``<job>.sql`` file runs over the landing tables registered as views
under their own names and returns what the job of the same name returns.
The test suite compares the Spark jobs with these queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
