"""Writes to raw tables stored as Parquet folders: append, overwrite, upsert, compaction.

Plain Parquet has no transactions, so every check runs before the first byte
is written, and every rewrite (overwrite, upsert, compaction) goes to a new
folder that the caller names. A job never overwrites a folder it reads.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeline.functions.text import quoted
from bronzeline.workspace import file_stats, has_data_files, qualified


class SchemaMismatch(ValueError):
    """The batch has columns the target table lacks."""


class DuplicateSourceKey(ValueError):
    """The upsert source holds a non-NULL key more than once."""


class SameLocation(ValueError):
    """A rewrite was asked to write over the folder it reads."""


def check_columns_subset(batch_columns: list[str], table_columns: list[str]) -> None:
    """Raise ``SchemaMismatch`` unless every batch column is a table column (case-sensitive)."""
    unknown = [c for c in batch_columns if c not in set(table_columns)]
    if unknown:
        raise SchemaMismatch(f"columns not in the target table: {unknown}")


_INTEGRAL_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _widens(batch_type: T.DataType, table_type: T.DataType) -> bool:
    """True when values of ``batch_type`` are stored as ``table_type`` without loss or failure."""
    if batch_type == table_type or isinstance(batch_type, T.NullType):
        return True
    integral = [i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(batch_type, t)]
    if integral:
        wider = [i for i, t in enumerate(_INTEGRAL_ORDER) if isinstance(table_type, t)]
        return bool(wider and wider[0] >= integral[0]) or isinstance(table_type, (T.DoubleType, T.DecimalType))
    return isinstance(batch_type, T.FloatType) and isinstance(table_type, T.DoubleType)


def check_types(batch: T.StructType, table: T.StructType) -> None:
    """Raise ``SchemaMismatch`` when a shared column would need a lossy or failing cast."""
    types = {f.name: f.dataType for f in table.fields}
    bad = [
        f"{f.name}: {f.dataType.simpleString()} -> {types[f.name].simpleString()}"
        for f in batch.fields
        if f.name in types and not _widens(f.dataType, types[f.name])
    ]
    if bad:
        raise SchemaMismatch(f"column types do not fit the target table: {bad}")


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in ``schema``'s column order and types; missing columns are typed NULLs."""
    present = set(df.columns)
    return df.select(
        [
            (quoted(f.name) if f.name in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def _count_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append_checked(spark: SparkSession, df: DataFrame, table_path: str) -> dict:
    """Append ``df`` to the table at ``table_path``, creating it when absent.

    The batch's column names must be a subset of the table's (case-sensitive,
    any order), and shared columns must fit the table's types without loss
    (equal, NULL-typed, or a widening such as int to bigint); otherwise
    ``SchemaMismatch`` is raised before anything is written. Missing columns
    are written as NULL. Returns ``{"rows_inserted": n}``.
    """
    if has_data_files(spark, table_path):
        target_schema = spark.read.parquet(table_path).schema
        check_columns_subset(df.columns, [f.name for f in target_schema.fields])
        check_types(df.schema, target_schema)
        batch = align_to_schema(df, target_schema)
    else:
        batch = df
    observed, obs = _count_rows(batch)
    observed.write.mode("append").parquet(table_path)
    return {"rows_inserted": int(obs.get["rows"])}


def append_evolving(spark: SparkSession, df: DataFrame, table_path: str) -> dict:
    """Append ``df`` allowing new columns; older rows read NULL in them.

    The batch is written with the union of the table's and its own columns,
    and readers use ``mergeSchema``. A column whose type differs from the
    table's raises, as Parquet schema merging would.
    """
    if has_data_files(spark, table_path):
        target_schema = spark.read.option("mergeSchema", "true").parquet(table_path).schema
        types = {f.name: f.dataType for f in target_schema.fields}
        for f in df.schema.fields:
            if f.name in types and types[f.name] != f.dataType:
                raise SchemaMismatch(
                    f"column {f.name!r} is {f.dataType.simpleString()} in the batch "
                    f"but {types[f.name].simpleString()} in the table"
                )
        widened = T.StructType(
            list(target_schema.fields) + [f for f in df.schema.fields if f.name not in types]
        )
        batch = align_to_schema(df, widened)
    else:
        batch = df
    observed, obs = _count_rows(batch)
    observed.write.mode("append").parquet(table_path)
    return {"rows_inserted": int(obs.get["rows"])}


def read_evolving(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table written by ``append_evolving``: the union of all file schemas."""
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def overwrite_table(
    spark: SparkSession, df: DataFrame, table_path: str, new_path: str
) -> dict:
    """Replace the table's contents with ``df`` by writing it to ``new_path``.

    The name check of ``append_checked`` applies against the current table.
    The current folder is never written, so a failed check or write leaves it
    as it was; callers switch readers to ``new_path`` afterwards.
    """
    if qualified(spark, table_path) == qualified(spark, new_path):
        raise SameLocation("overwrite must write to a new location")
    if has_data_files(spark, table_path):
        target_schema = spark.read.parquet(table_path).schema
        check_columns_subset(df.columns, [f.name for f in target_schema.fields])
        check_types(df.schema, target_schema)
        batch = align_to_schema(df, target_schema)
    else:
        batch = df
    observed, obs = _count_rows(batch)
    observed.write.mode("errorifexists").parquet(new_path)
    return {"rows_inserted": int(obs.get["rows"])}


# --- upsert ----------------------------------------------------------------------

ACTION = "__bl_action"
# Largest upsert source, in rows, that is broadcast instead of shuffling the target.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _any_null(cols: list[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull()
    return cond


def check_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateSourceKey`` when a non-NULL key occurs twice in ``source``."""
    dup = (
        source.where(~_any_null([quoted(k) for k in keys]))
        .groupBy(*[quoted(k) for k in keys])
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateSourceKey(f"source key repeated: {dup[0].asDict()}")


def upsert_actions(
    target: DataFrame, source: DataFrame, keys: list[str], preserve: tuple[str, ...] = (),
    broadcast_source: bool = False,
) -> DataFrame:
    """The merged table, with an extra column ``__bl_action``: insert, update or keep.

    Keys are compared with ``=``, so a NULL key never matches: NULL-keyed rows
    of either side bypass the join and are kept (target) or inserted (source).
    A matched row takes every source value, NULLs included; columns only the
    target has, and ``preserve`` columns, keep the target's value. Columns
    only the source has are added (NULL on target-only rows).

    By default both sides are shuffled on the keys (full outer join). With
    ``broadcast_source`` (for a source whose size was checked) the target is
    never shuffled: it streams through a left join against the broadcast
    source, and inserts are the source keys missing from the (small) set of
    matched keys.
    """
    t_cols = target.columns
    s_cols = source.columns
    out_cols = t_cols + [c for c in s_cols if c not in t_cols]
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_types = {f.name: f.dataType for f in source.schema.fields}

    t_null = _any_null([quoted(k) for k in keys])
    s_null = _any_null([quoted(k) for k in keys])

    def typed(c: str) -> T.DataType:
        return t_types.get(c) or s_types[c]

    t = target.select([quoted(c).alias(f"t_{i}") for i, c in enumerate(t_cols)] + [F.lit(True).alias("__bl_t")])
    s = source.select([quoted(c).alias(f"s_{i}") for i, c in enumerate(s_cols)] + [F.lit(True).alias("__bl_s")])
    ti = {c: f"t_{i}" for i, c in enumerate(t_cols)}
    si = {c: f"s_{i}" for i, c in enumerate(s_cols)}
    cond = None
    for k in keys:
        eq = F.col(ti[k]) == F.col(si[k])
        cond = eq if cond is None else cond & eq

    keyed_t = t.where(~_any_null([F.col(ti[k]) for k in keys]))
    keyed_s = s.where(~_any_null([F.col(si[k]) for k in keys]))
    if broadcast_source:
        kept_or_updated = keyed_t.join(F.broadcast(keyed_s), cond, "left")
        matched_keys = keyed_t.select(*[F.col(ti[k]) for k in keys]).join(
            F.broadcast(keyed_s.select(*[F.col(si[k]) for k in keys])), cond, "left_semi"
        ).distinct()
        inserts = keyed_s.join(
            F.broadcast(matched_keys),
            [F.col(si[k]) == matched_keys[ti[k]] for k in keys], "left_anti",
        )
        typed_t = t.schema
        joined = kept_or_updated.unionByName(
            inserts.select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in typed_t.fields if f.name != "__bl_t"],
                F.lit(None).cast("boolean").alias("__bl_t"), *inserts.columns,
            ).select(*kept_or_updated.columns)
        )
    else:
        joined = keyed_t.join(keyed_s, cond, "full_outer")

    matched = F.col("__bl_t").isNotNull() & F.col("__bl_s").isNotNull()
    from_source = F.col("__bl_s").isNotNull()

    def merged(c: str) -> Column:
        if c in si and c in ti:
            if c in preserve:
                return F.when(F.col("__bl_t").isNotNull(), F.col(ti[c])).otherwise(F.col(si[c]))
            return F.when(from_source, F.col(si[c])).otherwise(F.col(ti[c]))
        if c in si:
            return F.col(si[c])
        return F.col(ti[c])

    action = (
        F.when(matched, F.lit("update")).when(from_source, F.lit("insert")).otherwise(F.lit("keep"))
    )
    merged_rows = joined.select(
        [merged(c).cast(typed(c)).alias(c) for c in out_cols] + [action.alias(ACTION)]
    )
    null_t = target.where(t_null).select(
        [(quoted(c) if c in t_cols else F.lit(None)).cast(typed(c)).alias(c) for c in out_cols]
        + [F.lit("keep").alias(ACTION)]
    )
    null_s = source.where(s_null).select(
        [(quoted(c) if c in s_cols else F.lit(None)).cast(typed(c)).alias(c) for c in out_cols]
        + [F.lit("insert").alias(ACTION)]
    )
    return merged_rows.unionByName(null_t).unionByName(null_s)


def write_metrics(actions: DataFrame) -> DataFrame:
    """One row of merge counts from an action column: inserted, updated, deleted, affected.

    A matched key counts as updated even when no value changed; nothing is
    ever deleted. Counts are BIGINT.
    """
    inserted = F.count_if(F.col(ACTION) == "insert")
    updated = F.count_if(F.col(ACTION) == "update")
    return actions.agg(
        inserted.cast("bigint").alias("rows_inserted"),
        updated.cast("bigint").alias("rows_updated"),
        F.lit(0).cast("bigint").alias("rows_deleted"),
        (inserted + updated).cast("bigint").alias("rows_affected"),
    )


def upsert_table(
    spark: SparkSession,
    target_path: str,
    source: DataFrame,
    keys: list[str],
    out_path: str,
    preserve: tuple[str, ...] = (),
    evolve: bool = False,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> dict:
    """Merge ``source`` into the table at ``target_path``, writing the result to ``out_path``.

    Raises on repeated non-NULL source keys before writing. A missing target
    is created from the source. With ``evolve``, new source columns widen the
    table. A source of at most ``broadcast_rows`` rows (counted first, up to
    that bound) is broadcast so the target is not shuffled; ``None`` always
    shuffles. Returns the write metrics as a dict of ints.
    """
    if qualified(spark, target_path) == qualified(spark, out_path):
        raise SameLocation("an upsert must write to a new location")
    check_unique_keys(source, keys)
    if has_data_files(spark, target_path):
        target = spark.read.parquet(target_path)
        if not evolve:
            check_columns_subset(source.columns, target.columns)
        small = broadcast_rows is not None and source.limit(broadcast_rows + 1).count() <= broadcast_rows
        actions = upsert_actions(target, source, keys, preserve, broadcast_source=small)
    else:
        actions = source.withColumn(ACTION, F.lit("insert"))
    obs = Observation()
    observed = actions.observe(
        obs,
        F.count_if(F.col(ACTION) == "insert").alias("rows_inserted"),
        F.count_if(F.col(ACTION) == "update").alias("rows_updated"),
    )
    observed.drop(ACTION).write.mode("errorifexists").parquet(out_path)
    ins, upd = int(obs.get["rows_inserted"]), int(obs.get["rows_updated"])
    return {
        "rows_inserted": ins,
        "rows_updated": upd,
        "rows_deleted": 0,
        "rows_affected": ins + upd,
    }


# --- compaction ------------------------------------------------------------------

DEFAULT_TARGET_BYTES = 1 << 30


def compact_table(
    spark: SparkSession, src: str, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES,
    partition_by: list[str] | None = None,
) -> dict:
    """Rewrite the Parquet table at ``src`` into about bytes / ``target_bytes`` files at ``dst``.

    Rows are unchanged (the multiset of rows is kept); ``src`` is left alone and
    ``dst == src`` is refused. The file count comes from the input's bytes,
    summed by a Spark job over the file listing. Each task writes one file straight from the stored files that
    it reads, without a shuffle. Partitioned tables keep their
    partition columns and folders; a partition value of several times
    ``target_bytes`` is spread over as many tasks by a hash of the whole row,
    but never over more files than it had. A table with no stored files is left as it is
    (``written`` is false).
    """
    if qualified(spark, src) == qualified(spark, dst):
        raise SameLocation("compaction must write to a new location")
    stats = file_stats(spark, src).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")
    ).first()
    files_before, total_bytes = int(stats["files"]), int(stats["bytes"])
    if files_before == 0:
        return {"rows_before": 0, "rows_after": 0, "files_before": 0, "files_after": 0,
                "bytes": 0, "target_files": 0, "written": False}
    n = max(1, math.ceil(total_bytes / target_bytes))
    df = spark.read.parquet(src)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        parts = [quoted(c) for c in partition_by]
        file = F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_size").alias("__size")
        files = df.select(*parts, *file).groupBy(*parts, "__file").agg(F.first("__size").alias("__size"))
        sizes = files.groupBy(*[c.alias(f"__part_{i}") for i, c in enumerate(parts)]).agg(
            F.least(F.count(F.lit(1)), F.ceil(F.sum("__size") / target_bytes)).alias("__files")
        )
        same = reduce(and_, [c.eqNullSafe(F.col(f"__part_{i}")) for i, c in enumerate(parts)])
        spread = F.pmod(F.xxhash64(*[quoted(c) for c in df.columns]), F.col("__files"))
        out = observed.join(sizes, same).withColumn("__spread", spread)
        tasks = max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
        out = out.repartition(tasks, *parts, "__spread").select(*[quoted(c) for c in df.columns])
        out.write.partitionBy(*partition_by).mode("errorifexists").parquet(dst)
    else:
        observed.coalesce(n).write.mode("errorifexists").parquet(dst)
    rows_before = int(obs.get["rows"])
    rows_after = spark.read.parquet(dst).count()
    files_after = file_stats(spark, dst).count()
    return {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "files_before": files_before,
        "files_after": int(files_after),
        "bytes": total_bytes,
        "target_files": n,
        "written": True,
    }
