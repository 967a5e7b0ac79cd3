"""The ingestion cycle and reruns, with made-up loaders standing in for source connections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bronzeline.plans import control, cycle
from bronzeline.plans.zones import table_path

AS_OF = dt.datetime(2024, 12, 31, 13, 5, tzinfo=dt.timezone.utc)


def always(status):
    """A made-up loader whose every object ends with ``status``."""

    def loader(spark, data_dir, objects, root, as_of):
        return objects.select(
            *cycle.KEY, F.lit(status).alias("extract_status"), F.lit("made up").alias("extract_message"),
            F.lit(status).alias("load_status"), F.lit("made up").alias("load_message"),
            F.lit(1).cast("bigint").alias("rows"),
        )

    return loader


def loaders(status):
    return {t: always(status) for t in ("onpremsql", "restapi", "fileshare", "warehouse")}


def test_cycle_succeeds_when_every_object_completes(spark, sf0001, scratch):
    log = cycle.run_master_ingestion(spark, sf0001, scratch, AS_OF, loaders("Completed")).collect()
    plan = control.load_plan(spark, sf0001, AS_OF).count()
    masters = [r for r in log if r["Notebook_Name"] == "master_ingestion"]
    assert len(masters) == 1 and masters[0]["Run_Status"] == "Succeeded"
    assert len(log) == 1 + 3 * plan
    catalog = spark.read.parquet(table_path(scratch, "source_object"))
    planned = control.load_plan(spark, sf0001, AS_OF).select(*cycle.KEY)
    updated = catalog.join(planned, [catalog[k].eqNullSafe(planned[k]) for k in cycle.KEY], "left_semi")
    assert {r["IsEnabled"] for r in updated.collect()} == {"Y"}
    assert {r["LastRunTimeStamp"] for r in updated.collect()} == {"2024-12-31T13:05:00Z"}


def test_cycle_fails_the_master_and_marks_objects_in_error(spark, sf0001, scratch):
    log = cycle.run_master_ingestion(spark, sf0001, scratch, AS_OF, {}).collect()
    masters = [r for r in log if r["Notebook_Name"] == "master_ingestion"]
    assert masters[0]["Run_Status"] == "Error Occurred"
    objects = [r for r in log if r["Notebook_Name"] == "NB_Notebook_loading"]
    assert objects and {r["Run_Status"] for r in objects} == {"Exception Error"}
    catalog = spark.read.parquet(table_path(scratch, "source_object"))
    original = spark.read.parquet(f"{sf0001}/source_object.parquet")
    assert catalog.count() == original.count()
    assert catalog.where("IsEnabled = 'E'").count() >= len(objects)


def test_reruns_stop_at_success_or_after_the_allowed_attempts(spark, sf001, scratch):
    done = {r["TargetTableName"]: (r["attempts"], r["final_status"])
            for r in cycle.rerun_failed_objects(spark, sf001, scratch, AS_OF, loaders=loaders("Completed")).collect()}
    assert done and all(v == (1, "Completed") for v in done.values())
    failing = cycle.rerun_failed_objects(spark, sf001, scratch, AS_OF, loaders={}, default_attempts=2).collect()
    assert failing and all(r["final_status"] == "Connection Error" for r in failing)
    assert all(r["attempts"] >= 1 for r in failing)


def test_every_planned_object_with_records_reaches_bronze(spark, sf001, scratch):
    from collections import Counter

    from bronzeline.plans.deliveries import BRONZE

    log = cycle.run_master_ingestion(spark, sf001, scratch, AS_OF)
    plan = [tuple(r) for r in control.load_plan(spark, sf001, AS_OF).select(*cycle.KEY).distinct().collect()]
    delivered, broken = Counter(), set()
    for r in spark.read.parquet(f"{sf001}/source_record.parquet").collect():
        delivered[tuple(r[k] for k in cycle.KEY)] += 1
        if r["source_error"] is not None:
            broken.add(tuple(r[k] for k in cycle.KEY))
    bronze = spark.read.parquet(table_path(scratch, BRONZE))
    loaded = Counter(tuple(r[k] for k in cycle.KEY) for r in bronze.select(*cycle.KEY).collect())
    assert loaded and loaded.keys() <= set(plan) - broken
    assert all(n <= delivered[k] for k, n in loaded.items())
    # Objects that are loaded whole have all their records in Bronze.
    catalog = spark.read.parquet(f"{sf001}/source_object.parquet").where("lower(trim(DeltaHandle)) = 'overwrite' and IsCDCEnabled = 'N'")
    whole = {tuple(r) for r in catalog.select(*cycle.KEY).collect()} & set(plan) - broken
    assert all(loaded[k] == delivered[k] for k in whole)
    statuses = Counter(r["Run_Status"] for r in log.where("Notebook_Name = 'NB_extract_step'").collect())
    with_data = [k for k in plan if delivered[k] and k not in broken]
    assert statuses["Completed"] == len(with_data) and "Connection Error" not in statuses
    events = spark.read.option("mergeSchema", "true").parquet(table_path(scratch, "run_event"))
    assert events.agg(F.sum("Rows_Inserted")).first()[0] == bronze.count()
