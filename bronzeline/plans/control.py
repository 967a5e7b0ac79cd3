"""Jobs over the control tables: catalog planning, state updates and audit logs.

Each job takes a SparkSession and the folder holding the source tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.operators import audit, catalog
from bronzeline.operators.incremental import last_run
from bronzeline.operators.lineage import number_rows
from bronzeline.plans.zones import BUSINESS_ZONE
from bronzeline.workspace import read_table

DEFAULT_AS_OF = _dt.datetime(2024, 12, 31, 13, 5, tzinfo=_dt.timezone.utc)
COPY_WINDOW_AS_OF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def _objects(spark, data_dir):
    return read_table(spark, data_dir, "source_object")


def _systems(spark, data_dir):
    return read_table(spark, data_dir, "source_system")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "run_event")


# --- catalog ------------------------------------------------------------------------


def resolved_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with their system's settings (systems with no objects drop out)."""
    return catalog.resolve_sources(_objects(spark, data_dir), _systems(spark, data_dir))


def enabled_sources_of_type(
    spark: SparkSession, data_dir: str, types=("OnPremSQL",), state: str = "Y"
) -> DataFrame:
    """Catalog objects of the requested source types in state ``state`` (Y, or E for the second pass)."""
    sel = catalog.select_sources(resolved_sources(spark, data_dir), list(types), state)
    return sel.select("SourceSystemCode", "SourceSchemaName", "TargetTableName", "SourceType", "IsEnabled")


def due_sources(
    spark: SparkSession, data_dir: str, source_type: str | None = "onpremsql",
    as_of: _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Every resolved catalog row with ``LoadSource``: is it due for loading at ``as_of``."""
    flagged = catalog.flag_due_sources(resolved_sources(spark, data_dir), source_type, as_of)
    return flagged.select("SourceSystemCode", "SourceSchemaName", "TargetTableName", "LoadSource")


def target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table name and default landing file name of every catalog row."""
    return catalog.derive_target_names(_objects(spark, data_dir)).select(
        "SourceSystemCode", "SourceSchemaName", "TargetTableName", "target_table", "file_name"
    )


def catalog_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's option text parsed into a map, with malformed rows flagged."""
    identity = _objects(spark, data_dir).select(
        "SourceSystemCode", "SourceSchemaName", "TargetTableName", "Options"
    )
    return catalog.parse_options(identity)


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: objects still in error and change capture enabled without a key."""
    return catalog.validate_sources(_objects(spark, data_dir))


def table_last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's last successful run time from the appended last-run markers."""
    return last_run(read_table(spark, data_dir, "load_marker"))


def catalog_with_last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with ``LastRunTimeStamp`` set from the latest marker of each table.

    The updated catalog is written to a new folder below the checkpoint folder
    and returned read back.
    """
    from bronzeline.workspace import scratch_path

    updates = table_last_runs(spark, data_dir).select(
        "table_Name", F.lit(None).cast("string").alias("SourceSchemaName"), "last_run"
    )
    updated = catalog.update_last_run(_objects(spark, data_dir), updates)
    path = scratch_path(spark, "source_object")
    updated.write.parquet(path)
    return spark.read.parquet(path)


def file_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog settings of every known file name: catalog file names and landed file names."""
    objects = _objects(spark, data_dir)
    catalog_files = objects.where(
        F.col("SourceFileName").isNotNull() & (F.col("SourceFileName") != "")
    ).select(F.col("SourceFileName").alias("file_name"))
    landed = read_table(spark, data_dir, "landing_opportunity").select(
        F.element_at(F.split("landing_file", "/"), -1).alias("file_name")
    )
    files = catalog_files.unionByName(landed).distinct()
    return catalog.lookup_file_config(files, objects)


def zone_paths(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Landing, Staging, Archive and Quarantine folders of every object for a load at ``as_of``."""
    return catalog.assign_zone_paths(_objects(spark, data_dir), _systems(spark, data_dir), as_of, zone)


def local_event_times(spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Run-log event instants as wall-clock time in the business time zone."""
    from bronzeline.functions.text import local_wall_clock

    return _events(spark, data_dir).select(
        "event_id", local_wall_clock(F.col("event_time"), zone).alias("event_time_local")
    )


# --- log ids and load plans --------------------------------------------------------------


def next_master_id(events: DataFrame) -> int:
    """1 + the largest Log_ID in the run log (1 when empty). One scalar to the driver."""
    value = events.agg(F.max("Log_ID")).first()[0]
    return int(value or 0) + 1


def allocate_ids(objects: DataFrame, master: int) -> DataFrame:
    """Give the k-th object (by system, schema, table in binary order) ids master + 1 + 3k, +1, +2."""
    numbered = number_rows(objects, list(catalog.OBJECT_KEY), "__k")
    obj_id = F.lit(master) + 1 + 3 * (F.col("__k") - 1)
    return numbered.select(
        *[c for c in objects.columns],
        F.lit(master).cast("bigint").alias("master_log_id"),
        obj_id.cast("bigint").alias("object_log_id"),
        (obj_id + 1).cast("bigint").alias("extract_log_id"),
        (obj_id + 2).cast("bigint").alias("load_log_id"),
    )


def log_id_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log ids for a new master run, each enabled object and its two steps."""
    objects = catalog.enabled_objects(_objects(spark, data_dir)).select(*catalog.OBJECT_KEY).distinct()
    return allocate_ids(objects, next_master_id(_events(spark, data_dir)))


def open_master_run(spark: SparkSession, root: str, master: int, as_of: _dt.datetime, event_id: int) -> None:
    """Append the master run's opening event to the lakehouse run-event log."""
    from bronzeline.plans.zones import table_path
    from bronzeline.workspace import instant

    spark.range(1).select(
        F.lit(event_id).cast("bigint").alias("event_id"), instant(as_of).alias("event_time"),
        F.lit("log_init").alias("event_kind"), F.lit(master).cast("bigint").alias("Log_ID"),
        F.lit("").alias("Parent_Log_ID"), F.lit("ALL").alias("Source_System_Code"),
        F.lit(audit.MASTER_NOTEBOOK).alias("Notebook_Name"), F.lit("InProgress").alias("Run_Status"),
        F.lit("Initialised").alias("Run_Message"),
    ).write.mode("append").parquet(table_path(root, "run_event"))


def load_plan(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, check_health: bool = False,
    root: str | None = None,
) -> DataFrame:
    """One run's load plan: enabled, due objects with system, target names, mode and log ids.

    With ``check_health`` the catalog gates run first and raise before planning.
    With ``root`` the master run is opened in that lakehouse's run-event log.
    """
    objects = _objects(spark, data_dir)
    if check_health:
        catalog.assert_healthy(catalog.validate_sources(objects))
    enabled = catalog.enabled_objects(objects).distinct()
    resolved = enabled.join(
        F.broadcast(_systems(spark, data_dir).select("SourceSystemCode", "SourceType")),
        "SourceSystemCode",
        "inner",
    )
    due = catalog.flag_due_sources(resolved, None, as_of).where(F.col("LoadSource"))
    named = catalog.derive_target_names(due)
    planned = named.select(
        *catalog.OBJECT_KEY, "SourceType", "target_table", "file_name", "DeltaHandle"
    )
    events = _events(spark, data_dir)
    master = next_master_id(events)
    if root is not None:
        last_event = events.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
        open_master_run(spark, root, master, as_of, int(last_event) + 1)
    return allocate_ids(planned, master)


def run_load_plan(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The load plan of a new run whose master run is opened in a new lakehouse's run log."""
    from bronzeline.workspace import scratch_path

    return load_plan(spark, data_dir, as_of, root=scratch_path(spark, "lakehouse"))


# --- audit logs -----------------------------------------------------------------------


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook run log rebuilt from its open and update events."""
    return audit.build_run_log(_events(spark, data_dir))


def run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run detail log rebuilt from its open and update events."""
    return audit.build_run_details(_events(spark, data_dir))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object run's parameters stored as JSON and read back."""
    return audit.record_run_params(_events(spark, data_dir))


def step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run status and object state classified from each step's result text."""
    return audit.classify_outcome(_events(spark, data_dir))


def retryable_runs(
    spark: SparkSession, data_dir: str, statuses=("Connection Error",)
) -> DataFrame:
    """Object runs of each master that failed with a retryable status, with their parameters."""
    events = _events(spark, data_dir)
    return audit.retry_candidates(
        audit.build_run_log(events), audit.record_run_params(events), list(statuses)
    )


def master_run_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master run with its object runs and their step runs."""
    events = _events(spark, data_dir)
    return audit.run_tree(audit.build_run_log(events), audit.record_run_params(events))


def run_history_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog object: runs, latest status, last successful start and failures since."""
    events = _events(spark, data_dir)
    return audit.object_run_history(audit.build_run_log(events), audit.record_run_params(events))


def unfinished_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master run: the number of child runs that did not complete."""
    return audit.count_unfinished(audit.build_run_log(_events(spark, data_dir)))


def copy_metrics(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = COPY_WINDOW_AS_OF
) -> DataFrame:
    """Each pipeline run's copy counters from its latest copy activity around ``as_of``."""
    return audit.latest_copy_metrics(read_table(spark, data_dir, "copy_activity"), as_of)


def log_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline-log command batches flattened to one typed row per command."""
    return audit.parse_log_operations(read_table(spark, data_dir, "log_command"))


def control_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline detail log rebuilt from log commands."""
    return audit.build_control_details(log_operations(spark, data_dir))


def control_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline log headers rebuilt from log commands."""
    commands = read_table(spark, data_dir, "log_command")
    return audit.build_control_log(audit.parse_log_operations(commands), commands)
