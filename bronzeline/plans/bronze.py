"""Landing-to-Bronze loads.

A landed batch is archived and staged first, then loaded into its raw Bronze
table with cleaned headers, every value as text and five lineage columns.
The load counts what it wrote while writing (no second scan) and appends a
last-run marker for the table.
"""

from __future__ import annotations

import datetime as _dt
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.parsing import format_iso_z
from bronzeline.operators.lineage import add_lineage, number_rows
from bronzeline.operators.normalize import cast_all_to_string, sanitize_headers
from bronzeline.operators.tables import (
    SchemaMismatch,
    append_checked,
    check_columns_subset,
)
from bronzeline.operators.versions import load_table, read_current
from bronzeline.plans.zones import BUSINESS_ZONE, Zones, landing_folder, table_path
from bronzeline.sources.files import read_parquet_merged
from bronzeline.workspace import has_data_files, instant, visible_names

MARKER_TABLE = "load_marker"


class NoInputFiles(RuntimeError):
    """A load found no landed files or no rows."""


def promote_batch(
    spark: SparkSession, batch: DataFrame, zones: Zones, order_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> tuple[str, str] | None:
    """Copy ``batch`` to the dated Archive folder, then to the dated Staging folder.

    Both copies hold exactly the batch's rows; Landing is never removed.
    With ``order_by`` the batch is range-partitioned and sorted once on those
    columns (ties broken by arrival position), kept on the executors, and both
    copies are written from it: every file then holds one contiguous key range
    in order, which ``number_staged_rows`` uses to number rows without another
    pass. Returns the two absolute paths, or ``None`` when the batch has no
    rows (then nothing is written).
    """
    if batch.limit(1).count() == 0:
        return None
    archive, staging = zones.files(zones.archive), zones.files(zones.staging)
    if not order_by:
        batch.write.mode("errorifexists").parquet(archive)
        spark.read.parquet(archive).write.mode("errorifexists").parquet(staging)
        return staging, archive
    n = num_partitions or range_count(spark, batch)
    keys = [F.col(f"`{c}`") for c in order_by] + [F.col("__bl_tie")]
    ranged = (
        batch.withColumn("__bl_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .drop("__bl_tie")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        ranged.write.mode("errorifexists").parquet(archive)
        ranged.write.mode("errorifexists").parquet(staging)
    finally:
        ranged.unpersist()
    return staging, archive


def range_count(spark: SparkSession, batch: DataFrame) -> int:
    """Ranges for a batch: one per input split (each at most ``maxPartitionBytes``), at least the
    cluster's parallelism and at most ``spark.sql.shuffle.partitions``. Planning the splits runs no job."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    splits = batch.rdd.getNumPartitions()
    return max(1, min(limit, max(splits, spark.sparkContext.defaultParallelism)))


def number_staged_rows(spark: SparkSession, staging: str, order_by: list[str], name: str) -> DataFrame:
    """Staged rows with ``name`` = 1..N in ``order_by`` order, from a range-sorted Staging copy.

    Each Staging file holds one contiguous, sorted key range, so a row's
    number is the rows of all earlier files plus its Parquet row index in its
    own file. Files are ordered by their (first key, last key); the per-file
    counts and offsets are one small aggregate (one row per file), broadcast
    back to the rows.
    """
    staged = read_parquet_merged(spark, staging).select(
        "*", F.col("_metadata.file_path").alias("__bl_file"), F.col("_metadata.row_index").alias("__bl_idx")
    )
    key = F.struct(*[F.col(f"`{c}`") for c in order_by])
    per_file = staged.groupBy("__bl_file").agg(
        F.count(F.lit(1)).alias("__bl_n"), F.min(key).alias("__bl_lo"), F.max(key).alias("__bl_hi")
    )
    before = Window.orderBy("__bl_lo", "__bl_hi", "__bl_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "__bl_file", F.coalesce(F.sum("__bl_n").over(before), F.lit(0)).alias("__bl_off")
    )
    return (
        staged.join(F.broadcast(offsets), "__bl_file")
        .withColumn(name, (F.col("__bl_off") + F.col("__bl_idx") + 1).cast("bigint"))
        .drop("__bl_file", "__bl_idx", "__bl_off")
    )


def append_marker(
    spark: SparkSession, root: str, table_name: str, as_of: _dt.datetime, source_type: str
) -> None:
    """Append one last-run marker (table, time as ``yyyy-MM-ddTHH:mm:ssZ`` UTC, source type)."""
    marker = spark.range(1).select(
        F.lit(table_name).alias("table_Name"),
        format_iso_z(instant(as_of)).alias("LastRunTimeStamp"),
        F.lit(source_type).alias("SourceType"),
    )
    marker.write.mode("append").parquet(table_path(root, MARKER_TABLE))


def bronze_rows(
    staged: DataFrame,
    label,
    as_of,
    order_by: list[str],
    drop_columns: tuple[str, ...] = (),
    row_number_col: str | None = None,
) -> DataFrame:
    """Bronze form of a staged batch: cleaned headers, text values, lineage columns.

    Headers are cleaned first (raising on a collision). Row numbers run 1..N in
    ``order_by`` order over the whole batch, unless ``row_number_col`` names a
    column that already holds them. ``drop_columns`` (landing bookkeeping) are
    removed after numbering and are not hashed.
    """
    clean = sanitize_headers(staged)
    if row_number_col is None:
        numbered = number_rows(clean, order_by, "__bl_rn")
        rn = "__bl_rn"
    else:
        numbered, rn = clean, row_number_col
    keep = [c for c in clean.columns if c not in drop_columns and c != rn]
    projected = cast_all_to_string(numbered.select(*[F.col(f"`{c}`") for c in keep] + [F.col(rn)]))
    return add_lineage(
        projected.withColumn(rn, F.col(rn).cast("bigint")),
        label,
        as_of,
        row_number=rn,
        hash_columns=keep,
    ).drop(rn)


def ingest_bronze(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    system: str,
    table: str,
    label: str,
    as_of: _dt.datetime,
    mode: str = "append",
    zone: str = BUSINESS_ZONE,
    order_by: tuple[str, ...] = ("landing_file", "landing_row"),
    drop_columns: tuple[str, ...] = ("landing_file", "landing_row", "landed_at"),
    bronze_name: str | None = None,
    source_type: str = "FileShare",
) -> dict:
    """Load a landed batch into Bronze: archive, stage, clean, stamp, write, mark.

    The batch is range-sorted once on ``order_by`` while it is copied to
    Archive and Staging; Bronze row numbers come from the Staging files'
    row positions plus per-file offsets, so no step holds the whole batch in
    one task. ``drop_columns`` (landing bookkeeping) are not carried or hashed.
    Fails with ``NoInputFiles`` when the batch has no rows, and with
    ``HeaderCollision`` when two headers clean to the same name. ``mode`` is
    ``append`` (create the table if absent) or ``overwrite`` (write a new
    version and make it current). Returns the path of the current version and the write metrics.
    """
    zones = Zones(root, system, table, as_of, zone)
    sanitize_headers(batch)
    promoted = promote_batch(spark, batch, zones, list(order_by))
    if promoted is None:
        raise NoInputFiles(f"no landed rows for {system}/{table}")
    staging, archive = promoted
    numbered = number_staged_rows(spark, staging, list(order_by), "__bl_rn")
    rows = bronze_rows(numbered, label, as_of, [], drop_columns, row_number_col="__bl_rn")
    name = bronze_name or f"{system}_{table}".lower()
    path = table_path(root, name)
    metrics = load_table(spark, rows, path, mode)
    append_marker(spark, root, name, as_of, source_type)
    return {"bronze_path": metrics.pop("path"), "staging_path": staging, "archive_path": archive, **metrics}


def load_or_quarantine(
    spark: SparkSession, batch_path: str, bronze_path: str, quarantine_path: str
) -> dict:
    """Append one staged batch to Bronze, or send it whole to Quarantine.

    The batch loads when its column names are a subset of the table's
    (case-sensitive, any order; missing ones read NULL). Otherwise it is
    copied whole to ``quarantine_path`` (never the Staging folder) and Bronze
    is unchanged. The check runs before any write, so there is no partial
    append. Returns the outcome and the row count.
    """
    batch = spark.read.parquet(batch_path)
    try:
        if has_data_files(spark, bronze_path):
            check_columns_subset(batch.columns, spark.read.parquet(bronze_path).columns)
        metrics = append_checked(spark, batch, bronze_path)
        return {"outcome": "loaded", "rows": metrics["rows_inserted"]}
    except SchemaMismatch:
        rows = batch.count()
        batch.write.mode("errorifexists").parquet(quarantine_path)
        return {"outcome": "quarantined", "rows": rows}


def load_or_quarantine_batches(
    spark: SparkSession, staged: str, bronze_path: str, quarantine: str, batch_column: str = "batch"
) -> DataFrame:
    """Append all staged batches that fit to Bronze and send each of the others whole to Quarantine.

    Each batch is a folder ``<batch_column>=<name>`` below ``staged`` with columns of its own, and is judged
    as in ``load_or_quarantine``. Batches with equal columns and types are checked once and written by one job, so the
    number of jobs that move data grows with the number of schemas, not of batches. Rejected batches keep their
    folder names below ``quarantine``. Returns one row per batch: ``batch_column``, outcome and rows.
    """
    names = sorted(n for n in visible_names(spark, staged) if n.startswith(f"{batch_column}="))
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(lambda n: spark.read.parquet(f"{staged}/{n}").schema, names))
    alike: dict[str, list[str]] = {}
    for name, schema in zip(names, schemas):
        alike.setdefault(schema.json(), []).append(name)
    outcomes, counts = [], []
    for schema, members in alike.items():
        columns = T.StructType.fromJson(json.loads(schema)).add(batch_column, T.StringType())
        batches = spark.read.schema(columns).option("basePath", staged).parquet(*[f"{staged}/{n}" for n in members])
        try:
            append_checked(spark, batches.drop(batch_column), bronze_path)
            outcome = "loaded"
        except SchemaMismatch:
            batches.write.mode("append").partitionBy(batch_column).parquet(quarantine)
            outcome = "quarantined"
        outcomes += [(unquote(n.split("=", 1)[1]), outcome) for n in members]
        counts.append(batches.groupBy(batch_column).agg(F.count(F.lit(1)).alias("rows")))
    report = spark.createDataFrame(outcomes, f"`{batch_column}` STRING, outcome STRING")
    if not counts:
        return report.withColumn("rows", F.lit(0).cast("bigint"))
    return report.join(reduce(DataFrame.union, counts), batch_column, "left").select(
        batch_column, "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def number_dropped_rows(landed: DataFrame, name: str) -> DataFrame:
    """Rows of a landed file drop with ``name`` = 1..N in order of file path, then position in the file.

    A file of quoted text is read by one task, and positions within a task have no gaps. So a row's number is
    the rows of all earlier files plus its distance from the first position of its own file.
    """
    per_file = landed.groupBy("__file_path").agg(
        F.count(F.lit(1)).alias("__bl_n"), F.min("__file_pos").alias("__bl_first")
    )
    before = Window.orderBy("__file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "__file_path", (F.coalesce(F.sum("__bl_n").over(before), F.lit(0)) - F.col("__bl_first") + 1).alias("__bl_off")
    )
    return landed.join(F.broadcast(offsets), "__file_path").withColumn(name, F.col("__bl_off") + F.col("__file_pos")).drop("__bl_off")


def load_file_drop(
    spark: SparkSession, drop_root: str, prefix: str, root: str, system: str, table: str, label: str,
    as_of: _dt.datetime,
) -> dict:
    """Load a file-drop object: every ``<prefix>*.txt`` below ``drop_root``, merged, into Bronze.

    Fails with ``NoInputFiles`` when no file matches. The merged rows are
    landed as Parquet in a folder of their own, then loaded as text with lineage; row numbers follow
    (file path, position in file).
    """
    from bronzeline.sources.files import read_file_drop
    from bronzeline.workspace import file_stats

    if not has_data_files(spark, drop_root) or file_stats(spark, drop_root, f"{prefix}*.txt").limit(1).count() == 0:
        raise NoInputFiles(f"no {prefix}*.txt files below {drop_root}")
    merged = read_file_drop(spark, drop_root, prefix)
    landed = landing_folder(root, system, table)
    merged.write.parquet(landed)
    staged = spark.read.parquet(landed)
    if staged.limit(1).count() == 0:
        raise NoInputFiles(f"no {prefix}*.txt rows below {drop_root}")
    numbered = number_dropped_rows(staged, "__bl_rn")
    rows = bronze_rows(
        numbered, label, as_of, [], drop_columns=("__file_path", "__file_pos"), row_number_col="__bl_rn"
    )
    path = table_path(root, f"{system}_{table}".lower())
    metrics = load_table(spark, rows, path)
    append_marker(spark, root, f"{system}_{table}".lower(), as_of, "FileShare")
    return {"bronze_path": metrics.pop("path"), "landing_path": landed, **metrics}


def promoted_batch_report(
    spark: SparkSession, batch: DataFrame, zones: Zones, file_col: str = "landing_file"
) -> DataFrame:
    """Promote ``batch`` and report rows per landed file with the two zone paths (relative).

    An empty batch copies nothing and reports no rows.
    """
    promoted = promote_batch(spark, batch, zones)
    if promoted is None:
        return batch.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows")).select(
            file_col, "rows", F.lit(zones.staging).alias("staging_path"), F.lit(zones.archive).alias("archive_path")
        )
    archived = spark.read.parquet(promoted[1])
    return archived.groupBy(file_col).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        file_col, "rows", F.lit(zones.staging).alias("staging_path"), F.lit(zones.archive).alias("archive_path")
    )


# --- jobs over a folder of source tables --------------------------------------------

DEFAULT_AS_OF = _dt.datetime(2024, 12, 31, 13, 5, tzinfo=_dt.timezone.utc)


def ingest_opportunity_batch(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    label: str = "Staging/CRM/opportunity",
) -> DataFrame:
    """Load the landed opportunity batch (``landing_opportunity``) into a new Bronze table.

    The lakehouse root defaults to a new folder below the session's checkpoint
    folder. Returns the Bronze table read back.
    """
    from bronzeline.workspace import read_table, scratch_path

    root = root or scratch_path(spark, "lakehouse")
    batch = read_table(spark, data_dir, "landing_opportunity")
    result = ingest_bronze(spark, batch, root, "CRM", "opportunity", label, as_of)
    return spark.read.parquet(result["bronze_path"])


#: A full reload of the opportunity table lies between two appends: it holds what landed from the first time to the second.
RELOAD_SPAN = (_dt.datetime(2024, 5, 1, tzinfo=_dt.timezone.utc), _dt.datetime(2024, 9, 1, tzinfo=_dt.timezone.utc))


def reload_opportunity_table(
    spark: SparkSession, data_dir: str, root: str | None = None, span: tuple[_dt.datetime, _dt.datetime] = RELOAD_SPAN
) -> DataFrame:
    """Append early landed rows to a table, replace them by a full reload, and append the later rows to that.

    Returns the table as readers find it by its name: the reload and what came after it.
    """
    from bronzeline.workspace import read_table, scratch_path

    table = table_path(root or scratch_path(spark, "lakehouse"), "crm_opportunity")
    landing = read_table(spark, data_dir, "landing_opportunity")
    start, end = map(instant, span)
    landed = F.col("landed_at")
    load_table(spark, landing.where(landed < start), table)
    load_table(spark, landing.where((landed >= start) & (landed < end)), table, "overwrite")
    load_table(spark, landing.where(landed >= end), table)
    current = read_current(spark, table)
    return current.select("landing_file", "landing_row", *SOURCE_COLUMNS, "landed_at")


def promote_opportunity_batch(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Copy the landed opportunity batch to dated Staging and Archive folders; rows per file."""
    from bronzeline.workspace import read_table, scratch_path

    root = root or scratch_path(spark, "lakehouse")
    zones = Zones(root, "CRM", "opportunity", as_of, zone)
    return promoted_batch_report(spark, read_table(spark, data_dir, "landing_opportunity"), zones)


def landed_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed opportunity row numbered 1..N in (landing_file, landing_row) order."""
    from bronzeline.workspace import read_table

    landing = read_table(spark, data_dir, "landing_opportunity").select("landing_file", "landing_row")
    return number_rows(landing, ["landing_file", "landing_row"], "row_number")


SOURCE_COLUMNS = (
    "Id", "AccountId", "Name", "StageName", "Amount", "Expected_Revenue", "Probability_Pct", "CloseDate",
    "CurrencyIsoCode", "Market_Segment", "IsConfidential", "Owner_EmployeeNumber", "Gross_Fee_AUD",
    "Description", "SystemModstamp", "IsDeleted",
)


def landed_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each landed row's 16 source values, for change detection."""
    from bronzeline.operators.lineage import row_hash
    from bronzeline.workspace import read_table

    landing = read_table(spark, data_dir, "landing_opportunity")
    return landing.select("landing_file", "landing_row", row_hash(landing, list(SOURCE_COLUMNS)).alias("row_hash"))


INCREMENTAL_BOUND = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)


def landed_since_last_run(
    spark: SparkSession, data_dir: str, last_run: _dt.datetime | None = INCREMENTAL_BOUND,
    mode: str = "append", keys: str = "Id",
) -> DataFrame:
    """Landed rows newer than the last successful run (filter pushed into the scan)."""
    from bronzeline.operators.incremental import filter_since
    from bronzeline.workspace import read_table

    landing = read_table(spark, data_dir, "landing_opportunity")
    return filter_since(landing, "landed_at", last_run, mode, keys).select(
        "landing_file", "landing_row", "Id", "landed_at"
    )
