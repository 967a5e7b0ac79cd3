"""A whole ingestion cycle, and reruns of objects that failed with a retryable status.

The cycle is planned and recorded in bulk: the load plan is one DataFrame,
each source type is loaded by one job for all of its planned objects, and the
run-log events of the master run, every object and both steps of each
object are generated with one ``explode`` over the plan. By default all objects
are loaded together from what their sources deliver. Loaders can be given per
source type instead; an object whose type then has no loader (no connection
configured) is recorded with a 'Connection Error', which the rerun job retries.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions.parsing import format_iso_z
from bronzeline.operators import audit, catalog
from bronzeline.plans.control import load_plan, next_master_id
from bronzeline.plans.deliveries import load_deliveries
from bronzeline.plans.zones import table_path
from bronzeline.workspace import instant, read_table, scratch_path

DEFAULT_AS_OF = _dt.datetime(2024, 12, 31, 13, 5, tzinfo=_dt.timezone.utc)
KEY = list(catalog.OBJECT_KEY)
OUTCOME_SCHEMA = (
    "SourceSystemCode STRING, SourceSchemaName STRING, TargetTableName STRING, "
    "extract_status STRING, extract_message STRING, load_status STRING, load_message STRING, rows BIGINT, high_water_mark BIGINT"
)
CONNECTION_ERROR = "Connection Error"
# Events recorded per object: parameters, object open, extract open and update,
# load open and update, object update.
EVENTS_PER_OBJECT = 7

# A loader takes (spark, data_dir, planned objects of its type, lakehouse root, as_of)
# and returns one outcome row per object (OUTCOME_SCHEMA).
Loader = Callable[[SparkSession, str, DataFrame, str, _dt.datetime], DataFrame]


def load_objects(spark: SparkSession, data_dir: str, plan: DataFrame, root: str, as_of: _dt.datetime,
                 loaders: dict[str, Loader] | None) -> DataFrame:
    """Outcome per planned object: each source type's loader runs once for all its objects, or one for all types."""
    if loaders is None:
        path = scratch_path(spark, "outcomes")
        load_deliveries(spark, data_dir, plan, root, as_of).write.parquet(path)
        return spark.read.parquet(path)
    types = [r[0] for r in plan.select(F.lower(F.trim("SourceType"))).distinct().collect()]
    outcomes = []
    for t in types:
        objects = plan.where(F.lower(F.trim("SourceType")) == t).select(*KEY).distinct()
        loader = loaders.get(t or "")
        if loader is None:
            outcomes.append(objects.select(
                *KEY, F.lit(CONNECTION_ERROR).alias("extract_status"),
                F.lit(f"no connection configured for source type {t!r}").alias("extract_message"),
                F.lit("Process Halted").alias("load_status"), F.lit("Halt: nothing extracted").alias("load_message"),
                F.lit(0).cast("bigint").alias("rows"),
            ))
        else:
            outcomes.append(loader(spark, data_dir, objects, root, as_of))
    result = spark.createDataFrame([], OUTCOME_SCHEMA)
    for o in outcomes:
        result = result.unionByName(o, allowMissingColumns=True)
    return result


def _event(kind: str, log_id: Column, parent: Column | None, notebook: str | Column, status: Column | None,
           message: Column | None, error: Column | None = None, params: Column | None = None,
           rows: Column | None = None) -> Column:
    none = F.lit(None).cast("string")
    return F.struct(
        F.lit(kind).alias("event_kind"), log_id.cast("bigint").alias("Log_ID"),
        (parent.cast("string") if parent is not None else none).alias("Parent_Log_ID"),
        (notebook if isinstance(notebook, Column) else F.lit(notebook)).alias("Notebook_Name"),
        (status if status is not None else none).alias("Run_Status"),
        (message if message is not None else none).alias("Run_Message"),
        (error if error is not None else none).alias("Error_Message"),
        (params if params is not None else none).alias("ExecutionParameters"),
        (rows if rows is not None else F.lit(None).cast("bigint")).alias("Rows_Inserted"),
    )


def cycle_events(planned: DataFrame, master: int, master_status: Column | str | None, first_event_id: int,
                 as_of: _dt.datetime, master_system: str = "ALL") -> DataFrame:
    """Run-log events of one cycle: the master, and per object its run and two steps.

    ``planned`` has the plan's columns and the outcome columns. Events are
    generated per object with one ``explode``; ids follow the object's
    allocated log ids, event ids follow (object order, step order). With
    ``master_status`` None the master run is opened but not closed.
    """
    params = F.to_json(F.struct(
        F.col("SourceSystemCode").alias("varSourceSystem"), F.col("TargetTableName").alias("varTable"),
        F.lit("None").alias("varQuery"), F.lit(master).cast("bigint").alias("varMasterLogId"),
    ))
    obj_ok = (F.col("extract_status") == "Completed") & (F.col("load_status") == "Completed")
    obj_status = F.when(obj_ok, F.lit("Completed")).otherwise(F.lit("Exception Error"))
    per_object = F.array(
        _event("param_insert", F.col("object_log_id"), None, "NB_Notebook_loading", None, None, params=params),
        _event("log_init", F.col("object_log_id"), F.lit(master), "NB_Notebook_loading",
               F.lit("InProgress"), F.lit("Initialised")),
        _event("log_init", F.col("extract_log_id"), F.col("object_log_id"), "NB_extract_step",
               F.lit("InProgress"), F.lit("Initialised")),
        _event("log_update", F.col("extract_log_id"), None, "NB_extract_step", F.col("extract_status"),
               F.col("extract_message")),
        _event("log_init", F.col("load_log_id"), F.col("object_log_id"), "NB_load_step",
               F.lit("InProgress"), F.lit("Initialised")),
        _event("log_update", F.col("load_log_id"), None, "NB_load_step", F.col("load_status"),
               F.col("load_message"), rows=F.col("rows")),
        _event("log_update", F.col("object_log_id"), None, "NB_Notebook_loading", obj_status,
               F.lit("object finished"),
               error=F.when(~obj_ok, F.concat_ws(": ", F.col("extract_status"), F.col("extract_message")))),
    )
    per = EVENTS_PER_OBJECT
    objects = planned.select(
        "*", F.posexplode(per_object).alias("step", "e")
    ).select(
        (F.lit(first_event_id + 1) + F.floor((F.col("object_log_id") - master - 1) / 3) * per + F.col("step"))
        .cast("bigint").alias("event_id"),
        F.col("SourceSystemCode").alias("Source_System_Code"), F.col("TargetTableName").alias("Target_Object_Name"),
        "e.*",
    )
    spark = planned.sparkSession
    master_rows = spark.createDataFrame(
        [(first_event_id, "log_init", master, "", "InProgress", "Initialised")],
        "event_id BIGINT, event_kind STRING, Log_ID BIGINT, Parent_Log_ID STRING, Run_Status STRING, Run_Message STRING",
    )
    master_events = master_rows
    if master_status is not None:
        status = master_status if isinstance(master_status, Column) else F.lit(master_status)
        last_id = F.lit(first_event_id + 1) + F.lit(per) * planned.count()
        master_events = master_rows.unionByName(
            master_rows.select(
                last_id.cast("bigint").alias("event_id"), F.lit("log_update").alias("event_kind"),
                F.lit(master).cast("bigint").alias("Log_ID"), F.lit(None).cast("string").alias("Parent_Log_ID"),
                status.alias("Run_Status"), F.lit("cycle finished").alias("Run_Message"),
            )
        )
    master_events = master_events.select(
        "event_id", "event_kind", "Log_ID", "Parent_Log_ID", F.lit(master_system).alias("Source_System_Code"),
        F.lit(audit.MASTER_NOTEBOOK).alias("Notebook_Name"), "Run_Status", "Run_Message",
        F.lit(None).cast("string").alias("Error_Message"), F.lit(None).cast("string").alias("ExecutionParameters"),
        F.lit(None).cast("bigint").alias("Rows_Inserted"), F.lit(None).cast("string").alias("Target_Object_Name"),
    )
    stamped = objects.unionByName(master_events)
    return stamped.withColumn("event_time", instant(as_of))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The lakehouse run-event log; appends may carry different columns, so schemas are merged."""
    return spark.read.option("mergeSchema", "true").parquet(log_path)


def run_master_ingestion(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
    loaders: dict[str, Loader] | None = None,
) -> DataFrame:
    """One ingestion cycle; returns the cycle's run log (master, objects, steps).

    Plans the enabled, due objects; loads each source type with its loader;
    records every run and step; writes the catalog with each object's new
    state ('Y' and a new last run on success, 'E' otherwise) to a new folder
    below the lakehouse root; then gates the master on its unfinished
    children ('Error Occurred' when any did not complete, else 'Succeeded').
    """
    root = root or scratch_path(spark, "lakehouse")
    events = read_table(spark, data_dir, "run_event")
    plan = load_plan(spark, data_dir, as_of)
    master = int(plan.select("master_log_id").first()[0]) if plan.limit(1).count() else next_master_id(events)
    outcomes = load_objects(spark, data_dir, plan, root, as_of, loaders)
    planned = plan.join(outcomes, [plan[k].eqNullSafe(outcomes[k]) for k in KEY], "left").select(
        *[plan[k] for k in KEY], "object_log_id", "extract_log_id", "load_log_id",
        F.coalesce("extract_status", F.lit(CONNECTION_ERROR)).alias("extract_status"),
        F.coalesce("extract_message", F.lit("no outcome")).alias("extract_message"),
        F.coalesce("load_status", F.lit("Process Halted")).alias("load_status"),
        F.coalesce("load_message", F.lit("Halt")).alias("load_message"),
        F.coalesce("rows", F.lit(0)).alias("rows"), "high_water_mark",
    )
    planned_path = scratch_path(spark, "planned")
    planned.write.parquet(planned_path)
    planned = spark.read.parquet(planned_path)
    first_event = int(events.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]) + 1
    log_path = table_path(root, "run_event")
    cycle_events(planned, master, None, first_event, as_of).write.mode("append").parquet(log_path)
    # Gate: the master fails when any of its children did not complete.
    unfinished = audit.count_unfinished(audit.build_run_log(read_log(spark, log_path))).where(
        F.col("master_log_id") == master
    ).select("unfinished").first()
    master_status = "Error Occurred" if unfinished and unfinished[0] > 0 else "Succeeded"
    last_event = int(read_log(spark, log_path).agg(F.max("event_id")).first()[0])
    close = spark.createDataFrame(
        [(last_event + 1, "log_update", master, None, "ALL", audit.MASTER_NOTEBOOK, master_status, "cycle finished")],
        "event_id BIGINT, event_kind STRING, Log_ID BIGINT, Parent_Log_ID STRING, Source_System_Code STRING, "
        "Notebook_Name STRING, Run_Status STRING, Run_Message STRING",
    ).withColumn("event_time", instant(as_of))
    close.write.mode("append").parquet(log_path)
    ok = (F.col("extract_status") == "Completed") & (F.col("load_status") == "Completed")
    enabled = planned.select(
        *KEY, F.lit("IsEnabled").alias("field"), F.when(ok, "Y").otherwise("E").alias("value"), F.lit(1).alias("seq")
    )
    stamped = planned.where(ok).select(
        *KEY, F.lit("LastRunTimeStamp").alias("field"), format_iso_z(instant(as_of)).alias("value"),
        F.lit(1).alias("seq"),
    )
    marks = planned.where(ok & F.col("high_water_mark").isNotNull()).select(
        *KEY, F.lit("DeltaHighWaterMark").alias("field"), F.col("high_water_mark").cast("string").alias("value"), F.lit(1).alias("seq")
    )
    # The last run moves only for objects that loaded; failed ones keep their bookmark.
    updated = catalog.apply_state_updates(
        read_table(spark, data_dir, "source_object"), enabled.unionByName(stamped).unionByName(marks), as_of, stamp_last_run=False
    )
    updated.write.parquet(table_path(root, "source_object"))
    return audit.build_run_log(read_log(spark, log_path))


def rerun_failed_objects(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
    statuses: tuple[str, ...] = (CONNECTION_ERROR,), loaders: dict[str, Loader] | None = None,
    default_attempts: int = 3,
) -> DataFrame:
    """Rerun object runs that failed with a retryable status until they succeed or attempts run out.

    Candidates are the children of master runs, in the run log, whose status
    or whose steps' status is in ``statuses``, with the parameters recorded
    for them. Each attempt loads all remaining candidates with their source
    type's loader; attempts per object come from the catalog's
    ``MaxAttempts`` (``default_attempts`` when unreadable). Returns one row
    per candidate: its system and table, the attempts made and the final
    status.
    """
    root = root or scratch_path(spark, "lakehouse")
    events = read_table(spark, data_dir, "run_event")
    log = audit.build_run_log(events)
    params = audit.record_run_params(events)
    failed_steps = log.where(F.col("Run_Status").isin(*statuses)).select(
        F.col("Parent_Log_ID").alias("__obj")
    ).distinct()
    objects_failed = log.where(F.col("Run_Status").isin(*statuses)).select(F.col("Log_ID").alias("__obj"))
    failed_objects = failed_steps.unionByName(objects_failed).distinct()
    masters = audit.masters(log).select(F.col("Log_ID").alias("__m")).distinct()
    object_runs = log.join(masters, F.col("Parent_Log_ID") == F.col("__m")).join(
        failed_objects, F.col("Log_ID") == F.col("__obj")
    )
    candidates = object_runs.join(params.select("Log_ID", "varSourceSystem", "varTable"), "Log_ID").select(
        F.col("varSourceSystem").alias("SourceSystemCode"), F.col("varTable").alias("TargetTableName")
    ).distinct()
    objects = read_table(spark, data_dir, "source_object")
    systems = read_table(spark, data_dir, "source_system").select("SourceSystemCode", "SourceType")
    attempts_allowed = F.coalesce(F.expr("try_cast(trim(MaxAttempts) as int)"), F.lit(default_attempts))
    todo = candidates.join(
        objects.select("SourceSystemCode", "SourceSchemaName", "TargetTableName", attempts_allowed.alias("max_attempts")),
        ["SourceSystemCode", "TargetTableName"], "left",
    ).join(systems, "SourceSystemCode", "left").groupBy("SourceSystemCode", "TargetTableName").agg(
        F.first("SourceSchemaName", ignorenulls=True).alias("SourceSchemaName"),
        F.first("SourceType", ignorenulls=True).alias("SourceType"),
        F.coalesce(F.max("max_attempts"), F.lit(default_attempts)).alias("max_attempts"),
    )
    todo_path = scratch_path(spark, "rerun_candidates")
    todo.write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    limit = int(todo.agg(F.coalesce(F.max("max_attempts"), F.lit(0))).first()[0])
    results = spark.createDataFrame(
        [], "SourceSystemCode STRING, TargetTableName STRING, attempts INT, final_status STRING"
    )
    remaining = todo.withColumn("attempts", F.lit(0))
    for attempt in range(1, limit + 1):
        pending = remaining.where(F.col("attempts") < F.col("max_attempts"))
        if pending.limit(1).count() == 0:
            break
        outcome = load_objects(spark, data_dir, pending.select(*KEY, "SourceType"), root, as_of, loaders)
        tried = pending.join(outcome, ["SourceSystemCode", "TargetTableName"], "left").select(
            "SourceSystemCode", "TargetTableName", pending["SourceSchemaName"], "SourceType", "max_attempts",
            F.lit(attempt).alias("attempts"),
            F.when((F.col("extract_status") == "Completed") & (F.col("load_status") == "Completed"), "Completed")
            .otherwise(F.coalesce(F.col("extract_status"), F.lit(CONNECTION_ERROR))).alias("final_status"),
        )
        step_path = scratch_path(spark, f"rerun_attempt_{attempt}")
        tried.write.parquet(step_path)
        tried = spark.read.parquet(step_path)
        done = tried.where(
            (F.col("final_status") == "Completed") | ~F.col("final_status").isin(*statuses)
            | (F.col("attempts") >= F.col("max_attempts"))
        )
        results = results.unionByName(done.select("SourceSystemCode", "TargetTableName", "attempts", "final_status"))
        remaining = tried.join(done.select("SourceSystemCode", "TargetTableName"),
                               ["SourceSystemCode", "TargetTableName"], "left_anti").select(
            "SourceSystemCode", "TargetTableName", "SourceSchemaName", "SourceType", "max_attempts", "attempts"
        )
    return results
