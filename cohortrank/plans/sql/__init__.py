"""Reference SQL for queries whose result SQL can state exactly.

Each `<query>.sql` file computes what the query of that name returns, over
the stored tables registered as views under their own names. The test suite
runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
