"""Reference SQL queries for job results.

Each job that can be expressed in SQL has a ``.sql`` file of the same name next to its module. The
query computes the expected result for the job's default arguments. It uses the DuckDB dialect and
is not optimized for scale. The tests compare each job against its reference query.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent
# Shared CTEs available to every reference query.
COMMON_TABLES = PACKAGE / "operators" / "departures.sql"


def load_definitions(root_dir: Path = PACKAGE) -> dict[str, str]:
    """Load the ``.sql`` files under ``root_dir`` with shared CTEs prepended, keyed by job name."""
    shared_ctes = COMMON_TABLES.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(root_dir.rglob("*.sql"))
        if path != COMMON_TABLES
    }
