"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a job's result can be stated in SQL, a ``<job>.sql`` file beside its module holds that SQL,
written for DuckDB over the same Parquet tables registered as views under their table names; the
tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
