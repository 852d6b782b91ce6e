"""Reference SQL (DuckDB dialect) stating what some jobs compute, one ``<job>.sql`` file beside the jobs.

The statements read the raw tables registered as views under their own names.
Tests run them and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

REFERENCE_SQL = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
