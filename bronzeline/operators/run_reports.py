"""What reports read from the run log: the execution log of each master run, and each day's loads per system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.functions.text import local_wall_clock
from bronzeline.operators.audit import MASTER_NOTEBOOK

#: Statuses of runs that have no error to show.
WITHOUT_ERROR = ("Completed", "Succeeded", "InProgress")
LOADED = "Landing to Bronze"


def _seconds(micros: Column) -> Column:
    return micros.cast("double") / 1_000_000


def _busy_micros() -> Column:
    return F.unix_micros("Run_End_DateTime") - F.unix_micros("Run_Start_DateTime")


def master_runs(log: DataFrame) -> DataFrame:
    """Runs of the master notebook that have no parent."""
    return log.where((F.col("Parent_Log_ID") == 0) & (F.col("Notebook_Name") == MASTER_NOTEBOOK))


def object_runs(log: DataFrame) -> DataFrame:
    """Runs started by a master run, each once, with ``batch``, the master's log id."""
    batches = master_runs(log).select(F.col("Log_ID").alias("batch")).distinct()
    return log.join(batches, F.col("Parent_Log_ID") == F.col("batch"))


def batch_table(log: DataFrame) -> DataFrame:
    """One row per master run: when it started, in whole seconds since 1970, and how it ended."""
    return master_runs(log).select(
        F.col("Log_ID").cast("string").alias("batch_id"), F.unix_seconds("Run_Start_DateTime").alias("start_time"),
        F.col("Run_Status").alias("status"), F.col("Notebook_Name").alias("master_notebook"),
    )


def execution_log(log: DataFrame) -> DataFrame:
    """One row per run below a master run, objects and their steps, numbered in the order they started."""
    objects = object_runs(log)
    parents = objects.select(F.col("Log_ID").alias("object_run"), "batch").distinct()
    steps = log.join(parents, F.col("Parent_Log_ID") == F.col("object_run")).drop("object_run")
    runs = objects.unionByName(steps).distinct()
    started = Window.partitionBy("batch").orderBy("Run_Start_DateTime", "Log_ID", "Notebook_Name")
    return runs.select(
        F.col("batch").cast("string").alias("batch_id"), F.col("Log_ID").alias("log_id"), F.col("Notebook_Name").alias("notebook"),
        _seconds(F.unix_micros("Run_Start_DateTime")).alias("start_time"), F.col("Run_Status").alias("status"),
        F.when(~F.col("Run_Status").isin(*WITHOUT_ERROR), F.col("Run_Message")).alias("error"),
        _seconds(_busy_micros()).alias("execution_time"), F.row_number().over(started).alias("run_order"),
        F.lit(MASTER_NOTEBOOK).alias("master_notebook"),
    )


def daily_loads(log: DataFrame, details: DataFrame, zone: str) -> DataFrame:
    """Per day on which object runs started, in ``zone``, and source system: runs by outcome, rows written to Bronze, time spent.

    Rows are those that the steps of an object run report; they count for the
    day and system of the object run.
    """
    objects = object_runs(log).withColumn("load_day", local_wall_clock(F.col("Run_Start_DateTime"), zone).cast("date"))
    status, key = F.col("Run_Status"), ["load_day", "Source_System_Code"]
    runs = objects.groupBy(*key).agg(
        F.count(F.lit(1)).alias("object_runs"), F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "InProgress").alias("unfinished"),
        F.count_if(~status.isin("Completed", "InProgress")).alias("failed"),
        _seconds(F.coalesce(F.sum(_busy_micros()), F.lit(0))).alias("busy_seconds"),
    )
    steps = log.select("Notebook_Name", "Log_ID", F.col("Parent_Log_ID").alias("object_run"))
    counted = details.where(F.col("Data_Movement") == LOADED).join(steps, ["Notebook_Name", "Log_ID"])
    sums = ("Rows_Inserted", "Rows_Updated", "Rows_Deleted")
    per_run = counted.groupBy("object_run").agg(*[F.sum(c).alias(c) for c in sums])
    rows = objects.join(per_run, F.col("Log_ID") == F.col("object_run")).groupBy(*[F.col(c).alias(f"of_{c}") for c in key]).agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    same = (F.col("load_day") == F.col("of_load_day")) & F.col("Source_System_Code").eqNullSafe(F.col("of_Source_System_Code"))
    return runs.join(rows, same, "left").select(
        *key, "object_runs", "completed", "unfinished", "failed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.lower()) for c in sums], "busy_seconds",
    )
