"""Loading what the catalog's sources deliver, for all planned objects at once.

Whatever the type of a source, its records arrive in one table: the object they
belong to, when they changed, and the record itself. So one job lands and loads
the objects of every type, and their number doesn't add jobs.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions.parsing import parse_first_utc
from bronzeline.operators.catalog import OBJECT_KEY
from bronzeline.operators.lineage import add_lineage
from bronzeline.plans.zones import table_path
from bronzeline.workspace import read_table

KEY = list(OBJECT_KEY)
BRONZE = "source_records"
COMPLETED, HALTED, FAILED = "Completed", "Process Halted", "Query Error"


def object_name() -> Column:
    """An object's name in the lakehouse: system, schema and table."""
    return F.concat_ws(".", *[F.coalesce(F.lower(F.trim(k)), F.lit("")) for k in KEY])


def wanted_records(records: DataFrame, objects: DataFrame) -> DataFrame:
    """The planned objects' records that their loads ask for: ``KEY``, the record's columns and ``overwrite``.

    Change capture takes versions after the stored mark. Other objects with a
    key and a last run take what changed after it, unless they are overwritten;
    the rest take everything.
    """
    last_run = parse_first_utc(F.col("LastRunTimeStamp"))
    captured = F.upper(F.trim("IsCDCEnabled")) == "Y"
    overwrite = F.lower(F.trim("DeltaHandle")) == "overwrite"
    settings = objects.select(
        *[F.col(k).alias(f"__{k}") for k in KEY], F.coalesce(overwrite & ~captured, F.lit(False)).alias("overwrite"),
        F.when(captured, F.coalesce(F.expr("try_cast(trim(DeltaHighWaterMark) as bigint)"), F.lit(0))).alias("__mark"),
        F.when((F.trim("DeltaKeyColumns") != "") & ~F.coalesce(captured | overwrite, F.lit(False)), last_run).alias("__since"),
    ).dropDuplicates([f"__{k}" for k in KEY])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in KEY]
    new = F.when(F.col("__mark").isNotNull(), F.col("change_version") > F.col("__mark")).when(
        F.col("__since").isNotNull(), F.col("modified_at") > F.col("__since")).otherwise(True)
    matched = records.join(settings, same[0] & same[1] & same[2])
    return matched.withColumn("wanted", F.coalesce(new, F.lit(False)) & F.col("source_error").isNull()).drop(
        "__mark", "__since", *[f"__{k}" for k in KEY])


def load_deliveries(spark: SparkSession, data_dir: str, objects: DataFrame, root: str, as_of: _dt.datetime) -> DataFrame:
    """Load all planned ``objects`` from ``source_record`` into Bronze; returns the outcome of each.

    An object whose source broke off loads nothing and keeps what it had. One
    whose source delivers no records is halted. Records are landed first; Bronze
    holds them as text with lineage in one partition folder per object, which
    an overwriting load replaces. ``high_water_mark`` is the last change version loaded.
    """
    planned = read_table(spark, data_dir, "source_object").join(
        objects.select(*[F.col(k).alias(f"__{k}") for k in KEY]).distinct(), [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in KEY], "left_semi"
    )
    delivered = wanted_records(read_table(spark, data_dir, "source_record"), planned).withColumn("object", object_name())
    broken = delivered.where("source_error is not null").groupBy("object").agg(F.min("source_error").alias("broken"))
    seen = delivered.where("source_error is null").groupBy("object").agg(F.count(F.lit(1)).alias("delivered"))

    landing = f"{root.rstrip('/')}/Files/Landing/deliveries/load_{uuid.uuid4().hex}"
    columns = ["record_id", *KEY, "change_version", "change_operation", "modified_at", "record"]
    good = delivered.where("wanted").join(broken, "object", "left_anti")
    good.select("object", "overwrite", *columns).write.parquet(landing)
    landed = spark.read.parquet(landing)
    text = landed.select("object", "overwrite", *[F.col(c).cast("string").alias(c) for c in columns], F.col("record_id").alias("__order"))
    rows = add_lineage(text, F.col("object"), as_of, order_by=["object", "__order"], hash_columns=["record"]).drop("__order")
    bronze = table_path(root, BRONZE)
    replaced = rows.where("overwrite").drop("overwrite").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replaced.partitionBy("object").parquet(bronze)
    rows.where("not overwrite").drop("overwrite").write.mode("append").partitionBy("object").parquet(bronze)

    loaded = landed.groupBy("object").agg(F.count(F.lit(1)).alias("rows"), F.max("change_version").alias("high_water_mark"))
    named = objects.select(*KEY).distinct().withColumn("object", object_name())
    result = named.join(seen, "object", "left").join(broken, "object", "left").join(loaded, "object", "left")
    broke, nothing = F.col("broken").isNotNull(), F.col("delivered").isNull()
    status = lambda failed: F.when(broke, failed).when(nothing, HALTED).otherwise(COMPLETED)
    message = lambda failed: F.when(broke, failed).when(nothing, "Halt: the source delivered no records").otherwise("Succeeded")
    return result.select(
        *KEY, status(FAILED).alias("extract_status"), message(F.col("broken")).alias("extract_message"),
        status(HALTED).alias("load_status"), message(F.lit("Halt: nothing extracted")).alias("load_message"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "high_water_mark",
    )
