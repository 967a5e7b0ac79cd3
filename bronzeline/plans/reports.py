"""Reports over the run log for those who watch the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzeline.operators import run_reports
from bronzeline.operators.audit import build_run_details, build_run_log
from bronzeline.plans.zones import BUSINESS_ZONE, table_path
from bronzeline.workspace import read_table, scratch_path


def published_execution_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the batch table and the execution log of all master runs; returns the execution log."""
    gold = table_path(root or scratch_path(spark, "lakehouse"), "gold")
    log = build_run_log(read_table(spark, data_dir, "run_event"))
    run_reports.batch_table(log).write.parquet(f"{gold}/batch")
    run_reports.execution_log(log).write.parquet(f"{gold}/execution_log")
    return spark.read.parquet(f"{gold}/execution_log")


def daily_load_report(spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Each business day's loads per source system."""
    events = read_table(spark, data_dir, "run_event")
    return run_reports.daily_loads(build_run_log(events), build_run_details(events), zone)
