"""Audit logs rebuilt in bulk from append-only events.

Instead of one ``UPDATE`` per event, each log table is computed from the
whole event table: the open event of each run and its last applicable update
are found with grouped ``min_by`` / ``max_by`` aggregations (partial
aggregation runs map-side, so a run with very many events costs one row per
map task), then joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.parsing import parse_first_utc
from bronzeline.functions.text import blank_to_null

MASTER_NOTEBOOK = "master_ingestion"
COUNTERS = (
    "Files_Read", "Files_Written", "Rows_Read", "Rows_Affected", "Rows_Inserted",
    "Rows_Updated", "Rows_Deleted",
)


def _open_and_last_update(
    events: DataFrame, open_kind: str, update_kind: str, key: list[str],
    open_fields: list[str], update_fields: list[str],
) -> DataFrame:
    """Per key: the first open event and the last update after it (NULL struct when none).

    One grouped aggregation over the events (one scan, one shuffle, no join):
    ``min_by`` over open events and ``max_by`` over update events, each
    ignoring rows of the other kind. Keys with no open event are dropped.
    """
    is_open = F.col("event_kind") == open_kind
    is_update = F.col("event_kind") == update_kind
    both = events.where(is_open | is_update).groupBy(*key).agg(
        F.min_by(F.struct("event_id", "event_time", *open_fields), F.when(is_open, F.col("event_id"))).alias("o"),
        F.max_by(
            F.struct("event_id", "event_time", *update_fields), F.when(is_update, F.col("event_id"))
        ).alias("u"),
    )
    # The last update applies only when it comes after the open; if it does
    # not, no update does (every other update has a lower event_id still).
    applies = F.col("u.event_id") > F.col("o.event_id")
    return both.where(F.col("o").isNotNull()).withColumn("u", F.when(applies, F.col("u")))


def build_run_log(events: DataFrame) -> DataFrame:
    """One row per opened run (Notebook_Name, Log_ID) with its final status, message and times.

    The lowest ``log_init`` opens the run; the ``log_update`` with the highest
    event_id after it wins; updates with no open run are ignored. A blank or
    NULL parent is stored as 0. A non-empty error message, apostrophes
    removed, replaces the message.
    """
    key = ["Notebook_Name", "Log_ID"]
    j = _open_and_last_update(
        events, "log_init", "log_update", key,
        ["Parent_Log_ID", "Source_System_Code"],
        ["Run_Status", "Run_Message", "Error_Message"],
    )
    return run_log_columns(j)


def run_log_columns(j: DataFrame) -> DataFrame:
    """Run-log columns from per-run ``o`` (open) and ``u`` (applicable last update) structs."""
    parent = F.coalesce(F.expr("try_cast(trim(o.Parent_Log_ID) as bigint)"), F.lit(0))
    err = F.col("u.Error_Message")
    message = F.when(
        F.col("u").isNotNull(),
        F.coalesce(
            F.when(err.isNotNull() & (err != ""), F.regexp_replace(err, "'", "")),
            F.col("u.Run_Message"),
            F.lit("Initialised"),
        ),
    ).otherwise(F.lit("Initialised"))
    return j.select(
        F.col("Log_ID").cast("bigint").alias("Log_ID"),
        parent.cast("bigint").alias("Parent_Log_ID"),
        F.col("o.Source_System_Code").alias("Source_System_Code"),
        F.col("Notebook_Name"),
        F.col("o.event_time").alias("Run_Start_DateTime"),
        F.col("u.event_time").alias("Run_End_DateTime"),
        F.coalesce(F.col("u.Run_Status"), F.lit("InProgress")).alias("Run_Status"),
        message.alias("Run_Message"),
        F.col("o.event_time").alias("Created_DateTime"),
        F.coalesce(F.col("u.event_time"), F.col("o.event_time")).alias("Modified_DateTime"),
    )


def build_run_details(events: DataFrame) -> DataFrame:
    """One row per opened detail (Notebook_Name, Target_Object_Name, Log_ID).

    The last ``detail_update`` after the open replaces all seven counters at
    once, NULLs included; with none they are NULL.
    """
    key = ["Notebook_Name", "Target_Object_Name", "Log_ID"]
    j = _open_and_last_update(
        events, "detail_init", "detail_update", key,
        ["Data_Movement", "Source_Object_Name"], list(COUNTERS),
    )
    return j.select(
        F.col("Log_ID").cast("bigint").alias("Log_ID"),
        F.col("o.Data_Movement").alias("Data_Movement"),
        F.col("Notebook_Name"),
        F.col("o.Source_Object_Name").alias("Source_Object_Name"),
        F.col("Target_Object_Name"),
        *[F.col(f"u.{c}").cast("bigint").alias(c) for c in COUNTERS],
        F.col("o.event_time").alias("Created_DateTime"),
        F.coalesce(F.col("u.event_time"), F.col("o.event_time")).alias("Modified_DateTime"),
    )


# --- run parameters ------------------------------------------------------------------

PARAM_FIELDS = ("varSourceSystem", "varTable", "varQuery", "varMasterLogId")
_PARAM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PARAM_FIELDS])


def _literal_dict_to_json_udf():
    """A vectorised helper: Python dict literal text to JSON text; None when unreadable.

    Built as a closure so that it ships to executors by value.
    """

    def convert(texts):
        import ast
        import json

        def one(t):
            if t is None:
                return None
            try:
                value = ast.literal_eval(t.strip())
                return json.dumps(value) if isinstance(value, dict) else None
            except (TypeError, ValueError, SyntaxError, MemoryError, RecursionError):
                return None

        return texts.map(one)

    return F.pandas_udf(convert, T.StringType())


def _is_json_object(text: Column) -> Column:
    """Whether the whole text parses as JSON and is an object."""
    return text.rlike(r"^\s*\{") & F.try_parse_json(text).isNotNull()


def with_parameters_json(rows: DataFrame, column: str, out: str) -> DataFrame:
    """``rows`` plus ``out``: the parameter text as a JSON object.

    JSON text is kept as it is, on the JVM. Only rows whose text is not JSON
    (Python dict literals) are sent through a vectorised Python helper:
    the rows are split before the helper runs, since Spark evaluates a Python
    function for every row that reaches it.
    """
    text = F.col(column)
    as_json = rows.where(text.isNotNull() & _is_json_object(text)).withColumn(out, text)
    literal = rows.where(text.isNull() | ~_is_json_object(text)).withColumn(
        out, F.when(text.isNotNull(), _literal_dict_to_json_udf()(text))
    )
    return as_json.unionByName(literal)


def record_run_params(events: DataFrame) -> DataFrame:
    """One row per ``param_insert`` event: parameters stored as JSON and read back.

    The stored ``ExecutionParameters`` is a canonical JSON object of the four
    parameters; ``varMasterLogId`` is read back as a number.
    """
    inserts = events.where(F.col("event_kind") == "param_insert").select(
        "Log_ID", "Notebook_Name", "Target_Object_Name", "ExecutionParameters"
    )
    params = with_parameters_json(inserts, "ExecutionParameters", "__json").select(
        "Log_ID", "Notebook_Name", F.col("Target_Object_Name").alias("Notebook_Table"),
        F.from_json("__json", _PARAM_SCHEMA).alias("p"),
    )
    stored = F.to_json(
        F.struct(
            F.col("p.varSourceSystem").alias("varSourceSystem"),
            F.col("p.varTable").alias("varTable"),
            F.col("p.varQuery").alias("varQuery"),
            F.expr("try_cast(p.varMasterLogId as bigint)").alias("varMasterLogId"),
        )
    )
    return params.select(
        F.col("Log_ID").cast("bigint").alias("Log_ID"),
        "Notebook_Name",
        "Notebook_Table",
        F.when(F.col("p").isNotNull(), stored).alias("ExecutionParameters"),
        F.col("p.varSourceSystem").alias("varSourceSystem"),
        F.col("p.varTable").alias("varTable"),
        F.col("p.varQuery").alias("varQuery"),
        F.expr("try_cast(p.varMasterLogId as bigint)").alias("varMasterLogId"),
    )


def read_run_params(stored: DataFrame) -> DataFrame:
    """Recover the four parameters from stored ``ExecutionParameters`` JSON for a rerun."""
    p = F.from_json(F.col("ExecutionParameters"), _PARAM_SCHEMA)
    return stored.select(
        "Log_ID", "Notebook_Name", "Notebook_Table",
        p["varSourceSystem"].alias("varSourceSystem"), p["varTable"].alias("varTable"),
        p["varQuery"].alias("varQuery"),
        F.expr("try_cast(from_json(ExecutionParameters, 'varMasterLogId STRING').varMasterLogId as bigint)")
        .alias("varMasterLogId"),
    )


# --- outcomes and run trees -----------------------------------------------------------

LOAD_STEP = "NB_load_step"
EXTRACT_STEP = "NB_extract_step"


def classify_outcome(events: DataFrame, text_col: str = "Run_Message") -> DataFrame:
    """Run status and object state from step result text (case-sensitive substrings).

    Load steps: 'Error' gives 'Error Occurred', else 'Halt' 'Process Halted',
    else 'Failed' 'Process Failed', else 'Completed'. Extract steps: any of
    the three gives 'Process Halted'. The state is 'E' unless 'Completed'.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has = lambda s: text.contains(s)
    load = (
        F.when(has("Error"), "Error Occurred").when(has("Halt"), "Process Halted")
        .when(has("Failed"), "Process Failed").otherwise("Completed")
    )
    extract = F.when(has("Error") | has("Halt") | has("Failed"), "Process Halted").otherwise("Completed")
    rows = events.where(
        (F.col("event_kind") == "log_update") & F.col("Notebook_Name").isin(LOAD_STEP, EXTRACT_STEP)
    )
    outcome = F.when(F.col("Notebook_Name") == LOAD_STEP, load).otherwise(extract)
    return rows.select(
        "event_id",
        outcome.alias("outcome"),
        F.when(outcome == "Completed", "Y").otherwise("E").alias("state"),
    )


def masters(run_log: DataFrame) -> DataFrame:
    """Master runs: parent 0 and notebook ``master_ingestion``."""
    return run_log.where((F.col("Parent_Log_ID") == 0) & (F.col("Notebook_Name") == MASTER_NOTEBOOK))


def retry_candidates(
    run_log: DataFrame, params: DataFrame, statuses: list[str] = ("Connection Error",)
) -> DataFrame:
    """Distinct child runs of masters whose status is in ``statuses``, with their parameters."""
    m = masters(run_log).select(F.col("Log_ID").alias("master_log_id")).distinct()
    children = run_log.where(F.col("Run_Status").isin(list(statuses))).join(
        m, F.col("Parent_Log_ID") == F.col("master_log_id"), "inner"
    )
    p = params.select(F.col("Log_ID").alias("__p_id"), "ExecutionParameters")
    return children.join(p, F.col("Log_ID") == F.col("__p_id"), "left").select(
        "master_log_id", "Log_ID", "Notebook_Name", "Run_Status", "ExecutionParameters"
    ).distinct()


def run_tree(run_log: DataFrame, params: DataFrame) -> DataFrame:
    """Distinct (master, object, step) chains with statuses and the object's parameters."""
    m = masters(run_log).select(F.col("Log_ID").alias("master_log_id")).distinct()
    objects = run_log.select(
        F.col("Log_ID").alias("object_log_id"), F.col("Parent_Log_ID").alias("__o_parent"),
        F.col("Run_Status").alias("object_status"),
    ).join(m, F.col("__o_parent") == F.col("master_log_id"), "inner")
    steps = run_log.select(
        F.col("Log_ID").alias("step_log_id"), F.col("Parent_Log_ID").alias("__s_parent"),
        F.col("Run_Status").alias("step_status"), F.col("Notebook_Name").alias("step_notebook"),
    )
    chains = objects.join(steps, F.col("__s_parent") == F.col("object_log_id"), "inner")
    p = params.select(F.col("Log_ID").alias("__p_id"), "ExecutionParameters")
    return chains.join(p, F.col("object_log_id") == F.col("__p_id"), "left").select(
        "master_log_id", "object_log_id", "step_log_id", "object_status", "step_status",
        "step_notebook", "ExecutionParameters",
    ).distinct()


def count_unfinished(run_log: DataFrame) -> DataFrame:
    """Per master: child runs whose status is not exactly 'Completed' (0 when none)."""
    m = masters(run_log).select(F.col("Log_ID").alias("master_log_id")).distinct()
    open_children = run_log.where(
        F.col("Run_Status").isNull() | (F.col("Run_Status") != "Completed")
    ).groupBy(F.col("Parent_Log_ID").alias("master_log_id")).agg(F.count(F.lit(1)).alias("__n"))
    return m.join(open_children, "master_log_id", "left").select(
        "master_log_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("unfinished")
    )


def object_run_history(run_log: DataFrame, params: DataFrame) -> DataFrame:
    """Per catalog object: its runs, latest status, last success and failures since then.

    Object runs are the children of master runs; the object is named by the
    parameters recorded for the run (system and table). Runs are ordered by
    start time, then id. Two grouped aggregations and one join on the object
    key, so a busy object costs one row per map task.
    """
    m = masters(run_log).select(F.col("Log_ID").alias("__m")).distinct()
    runs = run_log.join(m, F.col("Parent_Log_ID") == F.col("__m")).join(
        params.select("Log_ID", F.col("varSourceSystem").alias("SourceSystemCode"),
                      F.col("varTable").alias("TargetTableName")),
        "Log_ID",
    )
    key = ["SourceSystemCode", "TargetTableName"]
    order = F.struct("Run_Start_DateTime", "Log_ID")
    done = F.col("Run_Status") == "Completed"
    summary = runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by("Run_Status", order).alias("last_status"),
        F.max("Run_Start_DateTime").alias("last_run_start"),
        F.max(F.when(done, order)).alias("__last_ok"),
    )
    after = runs.join(summary.select(*key, "__last_ok"), key).groupBy(*key).agg(
        F.count_if(~done & (F.col("__last_ok").isNull() | (order > F.col("__last_ok")))).alias("failures_since_success")
    )
    return summary.join(after, key).select(
        *key, F.col("runs").cast("bigint"), "last_status", "last_run_start",
        F.col("__last_ok.Run_Start_DateTime").alias("last_success_start"),
        F.col("failures_since_success").cast("bigint"),
    )


class UnfinishedRuns(RuntimeError):
    """A master run has children that did not complete."""


def assert_finished(unfinished: DataFrame, master_log_id: int | None = None) -> None:
    """Fail the master run(s) when any child did not complete."""
    rows = unfinished.where(F.col("unfinished") > 0)
    if master_log_id is not None:
        rows = rows.where(F.col("master_log_id") == master_log_id)
    bad = rows.limit(5).collect()
    if bad:
        raise UnfinishedRuns(f"unfinished child runs: {[r.asDict() for r in bad]}")


# --- copy telemetry ------------------------------------------------------------------

COPY_ACTIVITY = "Copy Source to Target"
OUTPUT_COUNTERS = ("dataRead", "dataWritten", "filesRead", "filesWritten", "rowsRead", "rowsWritten")


def latest_copy_metrics(activities: DataFrame, as_of, before_days: int = 5,
                        after_days: int = 2) -> DataFrame:
    """Per pipeline run: counters of its latest eligible copy activity.

    Eligible: name exactly 'Copy Source to Target' and ``updated_at`` within
    [as_of - before_days, as_of + after_days]. Latest by ``activity_start``,
    ties to the larger ``activity_run_id``. NULL counters read 0; a zero
    rowsRead / rowsWritten falls back to dataRead / dataWritten and
    ``rows_from_volume`` flags it. Runs with no eligible activity get NULLs.
    """
    import datetime as _dt

    from bronzeline.workspace import instant

    if isinstance(as_of, Column):
        # Whole days as exact 24-hour spans, whatever the session time zone.
        lo = F.timestamp_micros(F.unix_micros(as_of) - F.lit(before_days * 86_400_000_000))
        hi = F.timestamp_micros(F.unix_micros(as_of) + F.lit(after_days * 86_400_000_000))
    else:
        lo = instant(as_of - _dt.timedelta(days=before_days))
        hi = instant(as_of + _dt.timedelta(days=after_days))
    eligible = (F.col("activity_name") == COPY_ACTIVITY) & (F.col("updated_at") >= lo) & (F.col("updated_at") <= hi)
    # One grouped aggregation over all activities: every run gets a row, and
    # only eligible activities compete for the latest one.
    j = activities.groupBy("pipeline_run_id").agg(
        F.max_by(
            F.struct("activity_run_id", "output"),
            F.when(eligible, F.struct("activity_start", "activity_run_id")),
        ).alias("a")
    )
    has = F.col("a").isNotNull()
    c = {k: F.coalesce(F.col(f"a.output.{k}"), F.lit(0)).cast("bigint") for k in OUTPUT_COUNTERS}
    rows_read = F.when(c["rowsRead"] == 0, c["dataRead"]).otherwise(c["rowsRead"])
    rows_written = F.when(c["rowsWritten"] == 0, c["dataWritten"]).otherwise(c["rowsWritten"])
    flag = (c["rowsRead"] == 0) | (c["rowsWritten"] == 0)
    return j.select(
        "pipeline_run_id",
        F.col("a.activity_run_id").alias("activity_run_id"),
        *[F.when(has, c[k]).alias(k) for k in ("dataRead", "dataWritten", "filesRead", "filesWritten")],
        F.when(has, rows_read).alias("rowsRead"),
        F.when(has, rows_written).alias("rowsWritten"),
        F.when(has, flag).alias("rows_from_volume"),
    )


# --- pipeline-log commands -------------------------------------------------------------

COMMAND_FIELDS = (
    "lh_name", "Source_System_Code", "Data_Movement", "Source_Object_Name", "Target_Object_Name",
    "Control_DB_Name", "Pipeline_Name", "Pipeline_Run_ID", "Log_Operation", "Log_ID",
    "Log_Detail_ID", "Data_Movement_Stage", "Output_Metric",
)
_COMMANDS_SCHEMA = T.ArrayType(
    T.StructType([
        T.StructField("parameters", T.StructType([T.StructField(f, T.StringType()) for f in COMMAND_FIELDS]))
    ])
)
METRIC_COUNTERS = ("rowsInserted", "rowsUpdated", "rowsDeleted", "rowsAffected", "filesRead", "filesWritten")
_METRIC_SCHEMA = T.StructType([
    T.StructField("value", T.StructType(
        [T.StructField(f, T.StringType()) for f in METRIC_COUNTERS]
        + [T.StructField(f, T.StringType()) for f in (
            "run_message", "status", "start", "duration", "Source_Object_Name", "Target_Object_Name")]
    ))
])
# Text forms accepted for a command's start time.
START_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "yyyy-MM-dd'T'HH:mm:ssZ", "yyyy-MM-dd'T'HH:mm:ss.SSSZ", "yyyy-MM-dd HH:mm:ss",
)


def parse_log_operations(commands: DataFrame) -> DataFrame:
    """One typed row per element of each command batch's JSON array.

    Keys come from ``parameters`` without the prefix; Log_ID and
    Log_Detail_ID are numbers ('' gives NULL). An ``Output_Metric`` of ''
    leaves every metric column NULL; otherwise blank or missing counters read
    0, the start is read as UTC, and the end is start plus the duration in
    whole seconds truncated toward zero (0 when not a number). Blank object
    names take the metric's when that is not blank.
    """
    exploded = commands.select(
        "command_id", F.posexplode(F.from_json("payload", _COMMANDS_SCHEMA)).alias("position", "cmd")
    )
    p = lambda f: F.col(f"cmd.parameters.{f}")
    metric_text = p("Output_Metric")
    metric = F.from_json(
        F.when(blank_to_null(metric_text).isNotNull(), metric_text), _METRIC_SCHEMA
    )["value"]
    has_metric = metric.isNotNull()
    counter = lambda k: F.when(
        has_metric, F.coalesce(F.expr(f"try_cast(trim(m.{k}) as bigint)"), F.lit(0))
    )
    duration = F.coalesce(F.expr("try_cast(trim(m.duration) as double)"), F.lit(0.0))
    start = parse_first_utc(F.col("m.start"), START_TIME_FORMATS)
    end = F.timestamp_add("SECOND", duration.cast("bigint"), start)
    with_m = exploded.withColumn("m", metric)
    return with_m.select(
        F.col("command_id").cast("bigint").alias("command_id"),
        F.col("position").cast("int").alias("position"),
        p("Log_Operation").alias("Log_Operation"),
        p("Source_System_Code").alias("Source_System_Code"),
        p("Data_Movement").alias("Data_Movement"),
        p("Data_Movement_Stage").alias("Data_Movement_Stage"),
        p("Pipeline_Name").alias("Pipeline_Name"),
        p("Pipeline_Run_ID").alias("Pipeline_Run_ID"),
        F.expr("try_cast(trim(cmd.parameters.Log_ID) as bigint)").alias("Log_ID"),
        F.expr("try_cast(trim(cmd.parameters.Log_Detail_ID) as bigint)").alias("Log_Detail_ID"),
        F.coalesce(blank_to_null(p("Source_Object_Name")), blank_to_null(F.col("m.Source_Object_Name")),
                   p("Source_Object_Name")).alias("Source_Object_Name"),
        F.coalesce(blank_to_null(p("Target_Object_Name")), blank_to_null(F.col("m.Target_Object_Name")),
                   p("Target_Object_Name")).alias("Target_Object_Name"),
        *[counter(k).alias(f"Output_Metric_{k}") for k in METRIC_COUNTERS],
        F.col("m.status").alias("Output_Metric_status"),
        F.col("m.run_message").alias("Output_Metric_run_message"),
        F.when(F.col("m").isNotNull(), start).alias("Run_Start_DateTime"),
        F.when(F.col("m").isNotNull(), end).alias("Run_End_DateTime"),
    )


DETAIL_KEY = ("Source_System_Code", "Log_ID", "Log_Detail_ID", "Data_Movement_Stage")
DETAIL_INSERTS = ("Insert_Log_Details", "Log_Initialize_Metric")
DETAIL_UPDATE = "Update_Log_Details"


def build_control_details(ops: DataFrame) -> DataFrame:
    """Pipeline detail rows: inserted details updated by later commands with the same key.

    Commands are ordered by (command_id, position). The first insert opens a
    detail; the last later update (or else the insert) supplies every value.
    Updates with no inserted detail, and other operations, are ignored.
    """
    order = F.struct("command_id", "position")
    fields = [
        "Pipeline_Name", "Pipeline_Run_ID", "Data_Movement", "Source_Object_Name", "Target_Object_Name",
        "Output_Metric_status", "Output_Metric_run_message", "Run_Start_DateTime", "Run_End_DateTime",
        "Output_Metric_filesRead", "Output_Metric_filesWritten", "Output_Metric_rowsAffected",
        "Output_Metric_rowsInserted", "Output_Metric_rowsUpdated", "Output_Metric_rowsDeleted",
    ]
    row = F.struct(order.alias("ord"), *fields)
    key = list(DETAIL_KEY)
    is_insert = F.col("Log_Operation").isin(*DETAIL_INSERTS)
    is_update = F.col("Log_Operation") == DETAIL_UPDATE
    # One grouped aggregation: the first insert and the last update per key.
    j = ops.where(is_insert | is_update).groupBy(*key).agg(
        F.min_by(row, F.when(is_insert, order)).alias("o"),
        F.max_by(row, F.when(is_update, order)).alias("u"),
    ).where(F.col("o").isNotNull())
    win = F.when(F.col("u.ord") > F.col("o.ord"), F.col("u")).otherwise(F.col("o"))
    w = j.withColumn("w", win)
    return w.select(
        "Source_System_Code", "Log_ID", "Log_Detail_ID", "Data_Movement_Stage",
        F.col("w.Pipeline_Name").alias("Pipeline_Name"),
        F.col("w.Pipeline_Run_ID").alias("Pipeline_Run_ID"),
        F.col("w.Data_Movement").alias("Data_Movement"),
        F.col("w.Source_Object_Name").alias("Source_Object_Name"),
        F.col("w.Target_Object_Name").alias("Target_Object_Name"),
        F.col("w.Output_Metric_status").alias("Run_Status"),
        F.col("w.Output_Metric_run_message").alias("Run_Message"),
        F.col("w.Run_Start_DateTime").alias("Run_Start_DateTime"),
        F.col("w.Run_End_DateTime").alias("Run_End_DateTime"),
        F.col("w.Output_Metric_filesRead").alias("Files_Read"),
        F.col("w.Output_Metric_filesWritten").alias("Files_Written"),
        F.col("w.Output_Metric_rowsAffected").alias("Rows_Read"),
        F.col("w.Output_Metric_rowsInserted").alias("Rows_Inserted"),
        F.col("w.Output_Metric_rowsUpdated").alias("Rows_Updated"),
        F.col("w.Output_Metric_rowsDeleted").alias("Rows_Deleted"),
    )


HEADER_OPEN = "Initialise_Log"
HEADER_METRIC = "Log_Initialize_Metric"
HEADER_UPDATE = "Update_Log"


def build_control_log(ops: DataFrame, commands: DataFrame) -> DataFrame:
    """Pipeline log headers, one per (Source_System_Code, Log_ID).

    ``Initialise_Log`` opens a header with an empty status. It carries no id;
    the header takes the first id named later in the same command batch, or,
    when the batch names none, the next free id after every id in the log
    (allocated in (command_id, position) order). ``Log_Initialize_Metric``
    inserts a finished header. ``Update_Log`` sets status, message and end
    time by (system, id); the last update wins. Unknown operations are ignored.
    """
    received = commands.select("command_id", "received_at")
    o = ops.join(received, "command_id")
    named = o.where(F.col("Log_ID").isNotNull()).groupBy("command_id", "Source_System_Code").agg(
        F.min_by("Log_ID", F.col("position")).alias("__batch_id")
    )
    inits = o.where(F.col("Log_Operation") == HEADER_OPEN).join(
        named, ["command_id", "Source_System_Code"], "left"
    )
    max_id = ops.agg(F.coalesce(F.max("Log_ID"), F.lit(0))).first()[0]
    from bronzeline.operators.lineage import number_rows

    unnamed = number_rows(
        inits.where(F.col("__batch_id").isNull()).drop("__batch_id"), ["command_id", "position"], "__k"
    ).withColumn("__batch_id", F.lit(int(max_id)) + F.col("__k")).drop("__k")
    opened = inits.where(F.col("__batch_id").isNotNull()).unionByName(unnamed)
    order = F.struct("command_id", "position")
    opens = opened.select(
        "Source_System_Code", F.col("__batch_id").alias("Log_ID"), order.alias("ord"),
        "Pipeline_Name", "Pipeline_Run_ID", F.col("received_at").alias("Run_Start_DateTime"),
        F.lit("").alias("Run_Status"), F.lit(None).cast("string").alias("Run_Message"),
        F.lit(None).cast("timestamp").alias("Run_End_DateTime"),
    ).unionByName(
        o.where(F.col("Log_Operation") == HEADER_METRIC).select(
            "Source_System_Code", "Log_ID", order.alias("ord"), "Pipeline_Name", "Pipeline_Run_ID",
            F.coalesce("Run_Start_DateTime", "received_at").alias("Run_Start_DateTime"),
            F.coalesce("Output_Metric_status", F.lit("Succeeded")).alias("Run_Status"),
            F.col("Output_Metric_run_message").alias("Run_Message"),
            F.coalesce("Run_End_DateTime", "received_at").alias("Run_End_DateTime"),
        )
    )
    first_open = opens.groupBy("Source_System_Code", "Log_ID").agg(
        F.min_by(F.struct(*[c for c in opens.columns if c not in ("Source_System_Code", "Log_ID")]),
                 F.col("ord")).alias("h")
    )
    updates = o.where(F.col("Log_Operation") == HEADER_UPDATE).groupBy("Source_System_Code", "Log_ID").agg(
        F.max_by(
            F.struct(order.alias("ord"), "Output_Metric_status", "Output_Metric_run_message",
                     F.coalesce("Run_End_DateTime", "received_at").alias("end")),
            order,
        ).alias("u")
    )
    j = first_open.join(updates, ["Source_System_Code", "Log_ID"], "left")
    later = F.col("u.ord") > F.col("h.ord")
    return j.select(
        "Source_System_Code",
        F.col("Log_ID").cast("bigint").alias("Log_ID"),
        F.col("h.Pipeline_Name").alias("Pipeline_Name"),
        F.col("h.Pipeline_Run_ID").alias("Pipeline_Run_ID"),
        F.col("h.Run_Start_DateTime").alias("Run_Start_DateTime"),
        F.when(later, F.col("u.end")).otherwise(F.col("h.Run_End_DateTime")).alias("Run_End_DateTime"),
        F.when(later, F.coalesce(F.col("u.Output_Metric_status"), F.lit("Completed")))
        .otherwise(F.col("h.Run_Status")).alias("Run_Status"),
        F.when(later, F.col("u.Output_Metric_run_message")).otherwise(F.col("h.Run_Message")).alias("Run_Message"),
        F.col("h.Run_Start_DateTime").alias("Created_DateTime"),
        F.when(later, F.col("u.end")).otherwise(F.col("h.Run_Start_DateTime")).alias("Modified_DateTime"),
    )
