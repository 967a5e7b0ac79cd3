"""Lakehouse maintenance: table and column inventories, nightly compaction.

Inventories read the Spark catalog (metadata only). Compaction rewrites each
table with one distributed job per table into a new folder, then points the
table at it; views are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators.tables import DEFAULT_TARGET_BYTES, compact_table

VIEW_TYPES = ("VIEW", "TEMPORARY")


def table_inventory(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """``(database, table_name, table_type)`` for every table and view of ``databases`` (all when empty).

    The type is the catalog's table type (the ``Type`` of the extended
    description), ``TABLE`` when the catalog gives none.
    """
    names = databases or [d.name for d in spark.catalog.listDatabases()]
    rows = []
    for db in names:
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            rows.append((db, t.name, t.tableType or "TABLE"))
    return spark.createDataFrame(rows, "database STRING, table_name STRING, table_type STRING")


def column_inventory(spark: SparkSession, database: str, save_as: str | None = None) -> DataFrame:
    """One row per real column of every table of ``database``, partition columns once.

    Columns: database, table_name, col_name, data_type (the engine's simple
    type text in lower case), comment. With ``save_as`` the inventory is saved
    as that table (replacing it) and read back from it.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary or (t.tableType or "").upper() in VIEW_TYPES:
            continue
        for c in spark.catalog.listColumns(f"{database}.{t.name}"):
            rows.append((database, t.name, c.name, c.dataType, c.description))
    inventory = spark.createDataFrame(
        rows, "database STRING, table_name STRING, col_name STRING, data_type STRING, comment STRING"
    )
    if save_as:
        inventory.write.mode("overwrite").saveAsTable(save_as)
        return spark.table(save_as)
    return inventory


def table_location(spark: SparkSession, qualified_name: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").where(
        F.col("col_name") == "Location"
    ).collect()
    return rows[0]["data_type"]


def partition_columns(spark: SparkSession, table: str, database: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]


def compact_location(
    spark: SparkSession, src: str, dst: str, partition_by: list[str] | None = None,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> dict:
    """Compact the Parquet folder ``src`` into ``dst`` (see ``compact_table``)."""
    return compact_table(spark, src, dst, target_bytes, partition_by)


def maintain_tables(
    spark: SparkSession, databases: list[str] | None, new_root: str,
    target_bytes: int = DEFAULT_TARGET_BYTES, parallelism: int = 4,
) -> DataFrame:
    """Compact every non-view table of ``databases`` and point the table at its compacted folder.

    Tables are independent (each writes its own new folder), so up to
    ``parallelism`` compactions run as concurrent Spark jobs. Returns one row
    per compacted table: table_name, rows_before, rows_after, files_before,
    files_after. Views are left alone.
    """
    from concurrent.futures import ThreadPoolExecutor

    inventory = [r for r in table_inventory(spark, databases).collect() if r["table_type"].upper() not in VIEW_TYPES]

    def compact_one(row):
        name = f"{row['database']}.{row['table_name']}"
        src = table_location(spark, name)
        dst = f"{new_root.rstrip('/')}/{row['database']}/{row['table_name']}"
        parts = partition_columns(spark, row["table_name"], row["database"])
        stats = compact_location(spark, src, dst, parts, target_bytes)
        if stats["written"]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{dst}'")
            if parts:
                spark.sql(f"MSCK REPAIR TABLE {name}")
            spark.catalog.refreshTable(name)
        return (row["table_name"], stats["rows_before"], stats["rows_after"],
                stats["files_before"], stats["files_after"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(compact_one, inventory))
    return spark.createDataFrame(
        report,
        "table_name STRING, rows_before BIGINT, rows_after BIGINT, files_before BIGINT, files_after BIGINT",
    )
