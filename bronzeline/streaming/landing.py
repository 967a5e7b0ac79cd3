"""Structured Streaming jobs over landed files and event logs.

Every job keeps its progress in a checkpoint folder the caller names, so a
stopped job resumes where it left off. Micro-batches are written with
``foreachBatch`` to a folder named after the batch id in overwrite mode:
``foreachBatch`` is at-least-once, and a replayed batch replaces its own
folder instead of adding rows twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.operators import audit, nested
from bronzeline.operators.lineage import add_lineage
from bronzeline.functions.text import columns_as_text
from bronzeline.operators.normalize import sanitize_headers
from bronzeline.workspace import create_text, first_line, path_exists, visible_names

BATCH_COLUMN = "batch_id"
#: Bytes of landed files that one micro-batch takes when no number of files is given.
BATCH_BYTES = 256 << 20
#: Most tasks that list landed files together; a task of its own for each file takes far longer than to list it.
LISTING_TASKS = 64


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, landed files are listed by at most ``LISTING_TASKS`` tasks, however many there are."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_landed(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
               output_mode: str = "append", max_batches: int | None = None):
    """Process everything landed so far, or ``max_batches`` micro-batches of it; returns the stopped query."""
    with shared_listing(stream.sparkSession):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        if max_batches is None:
            query.awaitTermination()
            return query
        while query.isActive:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches:
                query.stop()
                break
            query.awaitTermination(0.2)
        return query


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving below ``landing_dir`` as a stream (oldest files first).

    A micro-batch takes ``files_per_batch`` files or, by default, about ``BATCH_BYTES``: each has a fixed
    cost, so many small files should share one.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    with shared_listing(spark):
        return reader.parquet(landing_dir)


# --- Landing to Bronze ---------------------------------------------------------------------


def bronze_batch(batch: DataFrame, file_col: str, position_col: str,
                 drop_columns: tuple[str, ...]) -> DataFrame:
    """Bronze rows of one micro-batch: cleaned text columns and lineage.

    ``_meta_Source_Filename`` is the row's file and ``_meta_File_Row_Number``
    its 1-based position in that file, so numbering needs no global order and
    stays the same whichever batch a file lands in. ``_meta_Processed_Datetime``
    is the processing time of the batch.
    """
    clean = sanitize_headers(batch)
    keep = [c for c in clean.columns if c not in drop_columns]
    with_meta = clean.select(
        *columns_as_text(clean, keep),
        F.col(file_col).alias("__file"),
        (F.col(position_col).cast("bigint") + 1).alias("__rn"),
    )
    return add_lineage(
        with_meta, F.col("__file"), F.current_timestamp(), row_number="__rn", hash_columns=keep
    ).drop("__file", "__rn")


def drain_landing(
    spark: SparkSession, landing_dir: str, schema: T.StructType, bronze_dir: str, checkpoint_dir: str,
    file_col: str | None = "landing_file", position_col: str | None = "landing_row",
    drop_columns: tuple[str, ...] = ("landing_file", "landing_row", "landed_at"),
    files_per_batch: int | None = None, max_batches: int | None = None,
):
    """Load files landed since the last run into Bronze, each file exactly once.

    Runs with ``availableNow``: everything landed so far is processed, then
    the query stops. With ``file_col`` None the file and each row's position
    come from the landed Parquet file itself (path and row index). The file-source checkpoint remembers consumed files, so
    a second run adds nothing. Landing is never modified. With
    ``max_batches`` the query is stopped after that many micro-batches (used
    to interrupt a drain). Returns the finished streaming query.
    """
    stream = landing_stream(spark, landing_dir, schema, files_per_batch)
    if file_col is None:
        # Files as they land carry no bookkeeping columns: take the file and the
        # row's position in it from the file itself.
        stream = stream.select(
            "*", F.col("_metadata.file_path").alias("__bl_file"), F.col("_metadata.row_index").alias("__bl_pos")
        )
        file_col, position_col = "__bl_file", "__bl_pos"
        drop_columns = tuple(drop_columns) + ("__bl_file", "__bl_pos")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = bronze_batch(batch, file_col, position_col, drop_columns)
        rows.write.mode("overwrite").parquet(_batch_folder(bronze_dir, batch_id))

    return run_landed(stream, write_batch, checkpoint_dir, max_batches=max_batches)


def read_bronze_batches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All rows written by micro-batches, without the batch id folder column."""
    return spark.read.parquet(bronze_dir).drop(BATCH_COLUMN)


# --- API pages to Landing ------------------------------------------------------------------


def _shapes(checkpoint_dir: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}-shape"


def known_shape(spark: SparkSession, checkpoint_dir: str, before: int | None = None) -> T.StructType:
    """The merged shape of all records that an API landing stream has seen, up to batch ``before``."""
    folder = _shapes(checkpoint_dir)
    batches = sorted(visible_names(spark, folder)) if path_exists(spark, folder) else []
    earlier = [b for b in batches if before is None or int(b) < before]
    return T.StructType.fromJson(json.loads(first_line(spark, f"{folder}/{earlier[-1]}"))) if earlier else T.StructType()


def stream_api_landing(
    spark: SparkSession, pages_dir: str, schema: T.StructType, landing_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
):
    """Land query records of arriving API pages, each page exactly once across restarts.

    The shape of the records is kept beside the checkpoint and widened by each
    micro-batch, so that a field keeps its columns when a batch has no value
    for it. Read the result with ``read_api_landing``.
    """
    stream = landing_stream(spark, pages_dir, schema, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = nested.raw_records(nested.good_pages(batch, nested.QUERY))
        shape = nested.widest(known_shape(spark, checkpoint_dir, batch_id), nested.record_shape(records))
        if not len(shape):
            return
        record = f"{_shapes(checkpoint_dir)}/{batch_id:012d}"
        if not path_exists(spark, record):
            create_text(spark, record, json.dumps(shape.jsonValue()))
        flat = nested.flatten_records(spark, batch, nested.as_text(shape))
        flat.write.mode("overwrite").parquet(_batch_folder(landing_dir, batch_id))

    return run_landed(stream, write_batch, checkpoint_dir)


def read_api_landing(spark: SparkSession, landing_dir: str, checkpoint_dir: str) -> DataFrame:
    """All landed records with one column for each field that any of them may hold, however they were batched."""
    fields = nested.flatten_schema(nested.as_text(known_shape(spark, checkpoint_dir)))
    columns = [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("object_name", T.StringType())]
    return spark.read.schema(T.StructType(columns + [T.StructField(name, T.StringType()) for name, _ in fields])).parquet(landing_dir).drop(BATCH_COLUMN)


# --- run log and account replica as stateful aggregations -----------------------------------


def run_log_state(events: DataFrame) -> DataFrame:
    """Per run (Notebook_Name, Log_ID): its first open and its last update, as a streaming aggregation.

    ``min_by`` / ``max_by`` keep two structs per run in the state store, so
    the state survives restarts and does not depend on batch boundaries.
    """
    is_open = F.col("event_kind") == "log_init"
    is_update = F.col("event_kind") == "log_update"
    return events.groupBy("Notebook_Name", "Log_ID").agg(
        F.min_by(
            F.struct("event_id", "event_time", "Parent_Log_ID", "Source_System_Code"),
            F.when(is_open, F.col("event_id")),
        ).alias("o"),
        F.max_by(
            F.struct("event_id", "event_time", "Run_Status", "Run_Message", "Error_Message"),
            F.when(is_update, F.col("event_id")),
        ).alias("u"),
    )


def run_log_from_state(state: DataFrame) -> DataFrame:
    """Run-log rows from ``run_log_state`` rows; runs whose open has not arrived are left out."""
    opened = state.where(F.col("o").isNotNull()).withColumn(
        "u", F.when(F.col("u.event_id") > F.col("o.event_id"), F.col("u"))
    )
    return audit.run_log_columns(opened)


def account_state(changes: DataFrame) -> DataFrame:
    """Per account: the change with the highest version (a streaming aggregation)."""
    return changes.groupBy("account_id").agg(
        F.max_by(
            F.struct("SYS_CHANGE_VERSION", "SYS_CHANGE_OPERATION", "changed_at"), F.col("SYS_CHANGE_VERSION")
        ).alias("c")
    )


def start_upsert_stream(state: DataFrame, out_dir: str, checkpoint_dir: str):
    """Run a streaming aggregation in update mode, writing changed keys per batch.

    Each batch's changed rows go to ``<out_dir>/batch_id=<n>`` (overwrite, so
    a replayed batch is not doubled). ``latest_rows`` reads the current view.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    return run_landed(state, write_batch, checkpoint_dir, "update")


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current row of every key: the one from the latest batch that changed it."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
