"""Reference SQL, one file per job, named after the job function it checks.

Each file states the job's result over the same source tables registered as
views under their table names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
