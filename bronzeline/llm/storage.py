"""Intermediate tables of the training-data operators, and words as they count them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeline.workspace import scratch_path

#: Characters between words, inside a regular-expression class: space, tab to carriage return.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps refer to them.

    The optimizer merges plain projections and pushes filters into them, and so
    may repeat a costly expression, even once per array element; it doesn't
    look through a generator.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` worked out once, for use inside array functions."""
    return F.get(F.transform(F.array(value), result), F.lit(0))
