"""Schema-level clean-up of landed batches: header names and column types.

Each function is a ``DataFrame -> DataFrame`` transform built as one
``select``, so Catalyst collapses it into the scan's projection.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bronzeline.functions.text import quoted, value_as_text


class HeaderCollision(ValueError):
    """Two source headers clean to the same column name."""


def clean_header(name: str) -> str:
    """Trim surrounding white space, turn each space and '-' into '_', drop '(' and ')'.

    Case and every other character are kept: ``'Gross Fee (AUD) '`` becomes
    ``'Gross_Fee_AUD'`` and ``'Probability (%)'`` becomes ``'Probability_%'``.
    """
    cleaned = name.strip().replace(" ", "_").replace("-", "_")
    return re.sub(r"[()]", "", cleaned)


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """(position from 1, original name, cleaned name); raises on a collision."""
    mapping = [(i + 1, c, clean_header(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, original, new in mapping:
        if new in seen:
            raise HeaderCollision(
                f"headers {seen[new]!r} and {original!r} both clean to {new!r}"
            )
        seen[new] = original
    return mapping


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by position to its cleaned name; raises on a collision."""
    mapping = header_mapping(df.columns)
    return df.toDF(*[new for _, _, new in mapping])


def header_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The renaming ``sanitize_headers`` applies, one row per column.

    Columns: position INT, original_name STRING, new_name STRING.
    """
    rows = header_mapping(df.columns)
    schema = "position INT, original_name STRING, new_name STRING"
    return spark.createDataFrame(rows, schema)


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Every column as text in the Bronze forms; NULL stays NULL."""
    return df.select(
        [value_as_text(quoted(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )


_TO_FLOAT = (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def cast_numeric_to_float(df: DataFrame) -> DataFrame:
    """Short, int, long, float and double columns become 32-bit float (lossy, round to even).

    Decimal, byte and non-numeric columns are left alone.
    """
    return df.select(
        [
            quoted(f.name).cast("float").alias(f.name)
            if isinstance(f.dataType, _TO_FLOAT)
            else quoted(f.name)
            for f in df.schema.fields
        ]
    )


def replace_void(df: DataFrame) -> DataFrame:
    """Top-level ``void`` columns become STRING and ``array<void>`` becomes ``array<string>``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NullType):
            cols.append(quoted(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.NullType):
            cols.append(quoted(f.name).cast("array<string>").alias(f.name))
        else:
            cols.append(quoted(f.name))
    return df.select(cols)
