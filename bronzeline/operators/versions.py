"""Which version of a table is current, for tables that are replaced while others read them.

A table starts in the folder of its name. Every full reload writes a folder of
its own beside it and, once that is complete, a small numbered record that names
it; the record with the highest number says where readers and appends find the
table. So a reload that fails or is still running changes nothing, an append
always adds to what readers see, and earlier versions stay until they are
cleaned up. Two writers can't record the same number: the later one fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bronzeline.operators.tables import append_checked, overwrite_table
from bronzeline.workspace import create_text, first_line, path_exists, visible_names

_DIGITS = 10


def _records(table_path: str) -> str:
    return f"{table_path}__versions"


def _recorded(spark: SparkSession, table_path: str) -> tuple[int, str | None]:
    """The highest number recorded, and the folder that the last complete record names."""
    folder = _records(table_path)
    numbers = sorted(visible_names(spark, folder), reverse=True) if path_exists(spark, folder) else []
    named = (first_line(spark, f"{folder}/{n}") for n in numbers)
    return int(numbers[0]) if numbers else 0, next(filter(None, named), None)


def current_path(spark: SparkSession, table_path: str) -> str:
    """The folder that holds the current version of the table at ``table_path``."""
    name = _recorded(spark, table_path)[1]
    return f"{table_path.rsplit('/', 1)[0]}/{name}" if name else table_path


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of the table at ``table_path``."""
    return spark.read.parquet(current_path(spark, table_path))


def load_table(spark: SparkSession, df: DataFrame, table_path: str, mode: str = "append") -> dict:
    """Append ``df`` to the current version of a table, or replace it by ``df`` (``overwrite``).

    Columns are checked as in ``append_checked`` before anything is written.
    Returns the number of rows and the ``path`` that is now current.
    """
    number, path = _recorded(spark, table_path)[0], current_path(spark, table_path)
    if mode == "append":
        return {**append_checked(spark, df, path), "path": path}
    if mode != "overwrite":
        raise ValueError(f"unknown load mode {mode!r}")
    new_path = f"{table_path}__{uuid.uuid4().hex}"
    metrics = overwrite_table(spark, df, path, new_path)
    create_text(spark, f"{_records(table_path)}/{number + 1:0{_DIGITS}d}", new_path.rsplit("/", 1)[1])
    return {**metrics, "path": new_path}
