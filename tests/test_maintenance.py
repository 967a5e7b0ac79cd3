"""Table and column inventories and nightly compaction on a small scratch database."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from bronzeline.plans import maintenance


def scratch_database(spark, folder):
    db = f"inv_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}/{db}'")
    events = spark.range(200).select(
        F.col("id").alias("event_id"), (F.col("id") % 3).cast("string").alias("kind"),
        F.struct(F.col("id").alias("rowsRead"), F.lit(1).alias("filesRead")).alias("output"),
    )
    events.repartition(6).write.format("parquet").partitionBy("kind").saveAsTable(f"{db}.events")
    spark.range(50).select(F.col("id").alias("Key Column"), F.lit(1.5).cast("decimal(18,2)").alias("amount")) \
        .repartition(5).write.format("parquet").saveAsTable(f"{db}.amounts")
    spark.sql(f"CREATE VIEW {db}.recent AS SELECT * FROM {db}.events WHERE event_id > 100")
    return db


def test_inventories_list_tables_views_and_real_columns(spark, scratch):
    db = scratch_database(spark, scratch)
    tables = {r["table_name"]: r["table_type"] for r in maintenance.table_inventory(spark, [db]).collect()}
    assert tables == {"events": "MANAGED", "amounts": "MANAGED", "recent": "VIEW"}
    cols = {(r["table_name"], r["col_name"]): r["data_type"] for r in maintenance.column_inventory(spark, db).collect()}
    assert cols == {
        ("events", "event_id"): "bigint", ("events", "kind"): "string",
        ("events", "output"): "struct<rowsRead:bigint,filesRead:int>",
        ("amounts", "Key Column"): "bigint", ("amounts", "amount"): "decimal(18,2)",
    }


def test_maintenance_compacts_tables_and_skips_views(spark, scratch):
    db = scratch_database(spark, scratch)
    before = {t: spark.table(f"{db}.{t}").count() for t in ("events", "amounts")}
    report = {r["table_name"]: r for r in maintenance.maintain_tables(spark, [db], f"{scratch}/compacted").collect()}
    assert set(report) == {"events", "amounts"}
    for name, row in report.items():
        assert row["rows_before"] == row["rows_after"] == before[name]
        assert row["files_after"] <= row["files_before"]
        assert spark.table(f"{db}.{name}").count() == before[name]
    assert spark.table(f"{db}.recent").count() == 99
