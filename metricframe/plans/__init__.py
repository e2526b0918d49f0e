"""Ready-made analyses and the jobs that bind them to named tables.

Each domain module has two layers: analysis functions that take DataFrames and column choices,
and job functions ``name(spark, root)`` that read the named tables under ``root`` and run one
report with its standard parameters. Reference SQL for a job, where the result can be stated in SQL,
sits in ``plans/sql/<job>.sql`` and is used by the tests as an independent oracle (DuckDB dialect).
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
