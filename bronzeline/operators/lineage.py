"""Lineage columns stamped on every Bronze row.

``number_rows`` gives a gap-free 1..N over a whole batch without moving the
batch into one task: rows are range-partitioned on a unique sort key (so a hot
file, or a block of repeated rows, is split across tasks), each range is
numbered locally, and the ranges are shifted by the running total of the
sizes of the ranges before them. Only the per-range counts (one row per
partition) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.functions.hashing import sha256_of_values
from bronzeline.functions.text import quoted, value_as_text
from bronzeline.workspace import instant, scratch_path

LINEAGE_COLUMNS = (
    "_meta_Processed_Datetime",
    "_meta_Source_Filename",
    "_meta_File_Row_Number",
    "_meta_Surrogate_Unique_ID",
    "_meta_Hash_All_Columns",
)

_PART = "__bl_part"
_POS = "__bl_pos"
_TIE = "__bl_tie"


def _partitions_for(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def number_rows(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name`` BIGINT: 1..N over all rows in ``order_by`` order, no gaps or repeats.

    Rows equal in ``order_by`` get distinct, consecutive numbers. The ranged
    rows are written once as an intermediate table below the session's
    checkpoint folder, so the counts and the numbering see exactly the same
    ranges even when tasks are retried on other executors.
    """
    spark = df.sparkSession
    keys = [quoted(c) if isinstance(c, str) else c for c in order_by]
    n = _partitions_for(df, num_partitions)
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *keys, F.col(_TIE))
        .sortWithinPartitions(*keys, F.col(_TIE))
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33),
        )
        .drop(_TIE)
    )
    staged_path = scratch_path(spark, "numbered")
    ranged.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # One row per range: bounded by the partition count, so it is safe to broadcast.
    offsets = (
        staged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("__bl_n"))
        .withColumn(
            "__bl_offset",
            F.coalesce(
                F.sum("__bl_n").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PART, "__bl_offset")
    )
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__bl_offset") + F.col(_POS) + 1).cast("bigint"))
        .drop(_PART, _POS, "__bl_offset")
    )


def row_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 fingerprint of ``columns`` (all by default) rendered as text, in order."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    return sha256_of_values([value_as_text(quoted(c), fields[c]) for c in names])


def add_lineage(
    df: DataFrame,
    source: str | Column,
    as_of,
    order_by: list[str | Column] | None = None,
    row_number: Column | str | None = None,
    hash_columns: list[str] | None = None,
) -> DataFrame:
    """Append the five ``_meta_*`` lineage columns.

    * ``_meta_Processed_Datetime``: ``as_of`` (aware datetime or a TIMESTAMP column);
    * ``_meta_Source_Filename``: ``source`` (text or a column);
    * ``_meta_File_Row_Number``: ``row_number`` when given (a column or the
      name of one), else 1..N in ``order_by`` order over the whole batch;
    * ``_meta_Surrogate_Unique_ID``: a random UUID per row;
    * ``_meta_Hash_All_Columns``: ``row_hash`` of the source columns.
    """
    source_cols = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    hashed = hash_columns if hash_columns is not None else source_cols
    out = df.withColumn("_meta_Hash_All_Columns", row_hash(df, hashed))
    if row_number is None:
        out = number_rows(out, order_by or [], "_meta_File_Row_Number")
    else:
        rn = F.col(row_number) if isinstance(row_number, str) else row_number
        out = out.withColumn("_meta_File_Row_Number", rn.cast("bigint"))
    processed = as_of if isinstance(as_of, Column) else instant(as_of)
    label = source if isinstance(source, Column) else F.lit(source)
    return out.select(
        *[quoted(c) for c in source_cols],
        processed.alias("_meta_Processed_Datetime"),
        label.cast("string").alias("_meta_Source_Filename"),
        F.col("_meta_File_Row_Number"),
        F.expr("uuid()").alias("_meta_Surrogate_Unique_ID"),
        F.col("_meta_Hash_All_Columns"),
    )
