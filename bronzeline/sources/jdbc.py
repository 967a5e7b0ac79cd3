"""Whole-table extracts from a relational source, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzeline.workspace import instant


def key_bounds(spark: SparkSession, url: str, relation: str, column: str, properties: dict) -> tuple:
    """(min, max) of ``column``, computed by the source database (one row comes back)."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) bounds", properties=properties
    ).first()
    return bounds["lo"], bounds["hi"]


def extract_table(
    spark: SparkSession, url: str, table: str, as_of, partition_column: str, num_partitions: int,
    query: str | None = None, lower: int | None = None, upper: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Every row of ``table`` (or of the configured ``query``) with ``meta_ExtractedDate = as_of``.

    The read is split into ``num_partitions`` ranges of ``partition_column``;
    the ranges only spread the work (rows outside the bounds fall in the first
    or last range), so the result does not depend on their number. Bounds
    default to the column's min and max, asked of the database.
    """
    props = dict(properties or {})
    relation = f"({query}) extract_query" if query else table
    if lower is None or upper is None:
        lo, hi = key_bounds(spark, url, relation, partition_column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        df = spark.read.jdbc(url, relation, properties=props)
    else:
        df = spark.read.jdbc(
            url, relation, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
            numPartitions=max(1, num_partitions), properties=props,
        )
    return df.withColumn("meta_ExtractedDate", instant(as_of))


def land_extract(df: DataFrame, path: str) -> DataFrame:
    """Write an extract as Parquet (the Landing copy) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


