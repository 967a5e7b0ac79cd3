"""The source catalog: which objects to load, from where, and into which table.

The catalog (``source_object``) and the systems (``source_system``) are
control tables. Systems are few and fixed in number, so joins broadcast the
system side; the catalog side stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeline.functions.parsing import ISO_Z, format_iso_z, parse_utc
from bronzeline.functions.text import local_wall_clock
from bronzeline.workspace import instant

CATALOG_COLUMNS = (
    "SourceSystemCode", "SessionTag", "DeltaLoadTimeStampName", "DeltaHandle", "LoadFrequency",
    "DeltaKeyColumns", "EndpointType", "EndpointPath", "DataPath", "SourceQuery",
    "SourceFileName", "SourceSchemaName", "TargetTableName", "SourceFileFormat",
    "SourceProcessType", "Options", "LastRunTimeStamp", "SecondsToWait", "MaxAttempts",
    "cancelPipeline", "IsCDCEnabled", "DeltaHighWaterMark", "IsEnabled",
)
SYSTEM_SETTINGS = (
    "SourceType", "RawLakehouseName", "LandingContainer", "StagingContainer",
    "ArchiveContainer", "QuarantineContainer",
)
OBJECT_KEY = ("SourceSystemCode", "SourceSchemaName", "TargetTableName")

# Upper bound on rows of source_system that may be broadcast; the table holds
# one row per connected system.
MAX_BROADCAST_SYSTEMS = 100_000


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def _systems_side(systems: DataFrame, columns) -> DataFrame:
    side = systems.select("SourceSystemCode", *columns)
    n = systems.count()
    return F.broadcast(side) if n <= MAX_BROADCAST_SYSTEMS else side


def resolve_sources(objects: DataFrame, systems: DataFrame) -> DataFrame:
    """Catalog rows with their system's settings; systems with no objects drop out.

    Inner join on ``SourceSystemCode`` (exact, case-sensitive); repeated
    catalog rows stay repeated.
    """
    return objects.join(_systems_side(systems, SYSTEM_SETTINGS), "SourceSystemCode", "inner").select(
        *CATALOG_COLUMNS, *SYSTEM_SETTINGS
    )


def select_sources(resolved: DataFrame, types: list[str], state: str = "Y") -> DataFrame:
    """Resolved catalog rows whose ``SourceType`` is in ``types`` (exact) and ``IsEnabled = state``."""
    return resolved.where(F.col("SourceType").isin(list(types)) & (F.col("IsEnabled") == state))


def flag_due_sources(resolved: DataFrame, source_type: str | None, as_of) -> DataFrame:
    """Add ``LoadSource``: true when the object is due for loading; never NULL.

    Due when the type matches ``source_type`` ignoring case and surrounding
    white space (any type when ``None``); the trimmed ``LoadFrequency`` is a
    number of hours above 0; and either ``LastRunTimeStamp`` is not a
    ``yyyy-MM-ddTHH:mm:ssZ`` time (never run) or the exact hours since it
    exceed the frequency.
    """
    freq = F.expr("try_cast(trim(LoadFrequency) as double)")
    last = parse_utc(F.col("LastRunTimeStamp"), ISO_Z)
    now = as_of if isinstance(as_of, Column) else instant(as_of)
    hours = (F.unix_micros(now) - F.unix_micros(last)) / F.lit(3_600_000_000.0)
    type_ok = F.lit(True) if source_type is None else (
        F.lower(F.trim(F.col("SourceType"))) == source_type.strip().lower()
    )
    due = type_ok & freq.isNotNull() & (freq > 0) & (last.isNull() | (hours > freq))
    return resolved.withColumn("LoadSource", F.coalesce(due, F.lit(False)))


def derive_target_names(objects: DataFrame) -> DataFrame:
    """Add ``target_table`` and ``file_name`` for each catalog row.

    ``target_table`` is the lower case of system, schema and table joined by
    '_', leaving out a schema that is empty after trimming; NULL when the
    table name is empty. ``file_name`` is ``SourceFileName`` when not empty,
    else ``TargetTableName.SourceProcessType``.
    """
    has_table = F.col("TargetTableName").isNotNull() & (F.col("TargetTableName") != "")
    schema = F.when(_non_empty(F.col("SourceSchemaName")), F.col("SourceSchemaName"))
    target = F.when(
        has_table, F.lower(F.concat_ws("_", F.col("SourceSystemCode"), schema, F.col("TargetTableName")))
    )
    file_name = F.when(
        F.col("SourceFileName").isNotNull() & (F.col("SourceFileName") != ""), F.col("SourceFileName")
    ).when(has_table, F.concat(F.col("TargetTableName"), F.lit("."), F.col("SourceProcessType")))
    return objects.withColumn("target_table", target).withColumn("file_name", file_name)


def parse_options(objects: DataFrame, column: str = "Options") -> DataFrame:
    """Add ``options_map`` MAP<STRING,STRING> and ``malformed`` BOOLEAN from ``k=v;k=v`` text.

    Empty or NULL text gives a NULL map and ``malformed`` false. Otherwise
    items are split on ';' and then '='; keys and values are trimmed. Any item
    without exactly one '=' (a trailing ';' included) or a repeated key makes
    the row malformed, with a NULL map. The new columns come last.
    """
    text = F.col(column)
    pairs = F.transform(F.split(text, ";"), lambda it: F.split(it, "="))
    well_formed = F.forall(pairs, lambda p: F.size(p) == 2)
    keys = F.transform(pairs, lambda p: F.trim(p[0]))
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    empty = text.isNull() | (text == "")
    ok = well_formed & unique
    as_map = F.map_from_arrays(keys, F.transform(pairs, lambda p: F.trim(p[1])))
    return objects.select(
        *[F.col(c) for c in objects.columns],
        F.when(~empty & ok, as_map).alias("options_map"),
        F.when(empty, F.lit(False)).otherwise(~ok).alias("malformed"),
    )


def validate_sources(objects: DataFrame) -> DataFrame:
    """Per system, after removing exact repeated rows: objects in error and CDC without key."""
    return objects.distinct().groupBy("SourceSystemCode").agg(
        F.count_if(F.col("IsEnabled") == "E").cast("bigint").alias("objects_in_error"),
        F.count_if(
            (F.col("IsCDCEnabled") == "Y") & ~_non_empty(F.col("DeltaKeyColumns"))
        ).cast("bigint").alias("cdc_without_key"),
    )


class CatalogUnhealthy(RuntimeError):
    """Objects are still in error, or change capture is enabled without a key."""


def assert_healthy(health: DataFrame) -> None:
    """Raise ``CatalogUnhealthy`` when any system has a count above 0."""
    bad = health.where((F.col("objects_in_error") > 0) | (F.col("cdc_without_key") > 0)).limit(5).collect()
    if bad:
        raise CatalogUnhealthy(f"catalog gates failed: {[r.asDict() for r in bad]}")


def update_last_run(objects: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``LastRunTimeStamp`` from per-table updates ``(table_Name, SourceSchemaName, last_run)``.

    An update with a NULL or empty schema matches the object in every schema
    whose ``TargetTableName`` equals ``table_Name`` exactly. The time is
    written ``yyyy-MM-ddTHH:mm:ssZ`` in UTC. Other rows and columns are
    unchanged; repeated catalog rows stay repeated. One left join.
    """
    any_schema = updates.where(
        F.col("SourceSchemaName").isNull() | (F.col("SourceSchemaName") == "")
    ).groupBy(F.col("table_Name").alias("__t")).agg(F.max("last_run").alias("__any"))
    per_schema = updates.where(
        F.col("SourceSchemaName").isNotNull() & (F.col("SourceSchemaName") != "")
    ).groupBy(F.col("table_Name").alias("__t2"), F.col("SourceSchemaName").alias("__s2")).agg(
        F.max("last_run").alias("__one")
    )
    joined = objects.join(any_schema, objects["TargetTableName"] == F.col("__t"), "left").join(
        per_schema,
        (objects["TargetTableName"] == F.col("__t2")) & (objects["SourceSchemaName"] == F.col("__s2")),
        "left",
    )
    newest = F.greatest(F.col("__any"), F.col("__one"))
    stamp = F.when(newest.isNotNull(), format_iso_z(newest)).otherwise(F.col("LastRunTimeStamp"))
    return joined.select(
        *[stamp.alias(c) if c == "LastRunTimeStamp" else F.col(c) for c in objects.columns]
    )


# Catalog fields that state updates may set, and the text each update writes.
STATE_FIELDS = ("IsEnabled", "cancelPipeline", "DeltaHighWaterMark", "LastRunTimeStamp")


def apply_state_updates(objects: DataFrame, updates: DataFrame, as_of, stamp_last_run: bool = True) -> DataFrame:
    """Apply bulk state updates to the catalog in one pass.

    ``updates`` has (SourceSystemCode, SourceSchemaName, TargetTableName,
    field, value, seq): the object's identity (a NULL or empty schema, or a
    NULL system, matches every one), the catalog field to set (one of
    ``STATE_FIELDS``) and its new text. Per object and field the update with
    the highest ``seq`` wins. With ``stamp_last_run`` every updated object
    also gets ``LastRunTimeStamp`` = ``as_of`` unless an update sets it. Other rows and
    columns are unchanged; repeated catalog rows stay repeated.
    """
    ts = as_of if isinstance(as_of, Column) else instant(as_of)
    upd = updates.where(F.col("field").isin(*STATE_FIELDS)).select(
        F.when(F.col("SourceSystemCode") != "", F.col("SourceSystemCode")).alias("__sys"),
        F.when(F.trim(F.col("SourceSchemaName")) != "", F.col("SourceSchemaName")).alias("__sch"),
        F.col("TargetTableName").alias("__tbl"), "field", "value", "seq",
    )
    pivoted = upd.groupBy("__sys", "__sch", "__tbl").pivot("field", list(STATE_FIELDS)).agg(
        F.max_by(F.struct(F.col("value").alias("v"), F.col("seq").alias("s")), F.col("seq"))
    )
    latest = pivoted.select("__sys", "__sch", "__tbl", *[F.col(f).alias(f"__u_{f}") for f in STATE_FIELDS])
    match = (
        (objects["TargetTableName"] == F.col("__tbl"))
        & (F.col("__sys").isNull() | (objects["SourceSystemCode"] == F.col("__sys")))
        & (F.col("__sch").isNull() | (objects["SourceSchemaName"] == F.col("__sch")))
    )
    keyed = objects.withColumn("__row", F.monotonically_increasing_id())
    joined = keyed.join(latest, match, "left")
    # Several update groups may match one row (an all-schema update and a schema
    # one): the highest seq per field wins.
    merged = joined.groupBy("__row").agg(
        *[F.first(keyed[c], ignorenulls=False).alias(c) for c in objects.columns],
        *[F.max_by(F.col(f"__u_{f}.v"), F.col(f"__u_{f}.s")).alias(f"__new_{f}") for f in STATE_FIELDS],
        F.max(F.col("__tbl").isNotNull()).alias("__hit"),
    )
    out = []
    for c in objects.columns:
        if c == "LastRunTimeStamp":
            out.append(F.coalesce(F.col("__new_LastRunTimeStamp"),
                                  F.when(F.col("__hit") & F.lit(stamp_last_run), format_iso_z(ts)),
                                  F.col(c)).alias(c))
        elif c in STATE_FIELDS:
            out.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def reset_errors(objects: DataFrame) -> DataFrame:
    """Objects left in error ('E') back to enabled ('Y'), for the next run's second pass."""
    return objects.withColumn(
        "IsEnabled", F.when(F.col("IsEnabled") == "E", F.lit("Y")).otherwise(F.col("IsEnabled"))
    ).select(*objects.columns)


def lookup_file_config(files: DataFrame, objects: DataFrame) -> DataFrame:
    """For each ``file_name``: target table, load mode, keys and process type from the catalog.

    A file matches catalog rows whose ``SourceFileName`` equals it exactly;
    of several, the first in (system, schema, table) order wins. No match
    gives NULLs. One aggregation over the catalog and one left join.
    """
    ordering = F.struct(*[F.col(c) for c in OBJECT_KEY])
    first = objects.where(F.col("SourceFileName").isNotNull()).groupBy("SourceFileName").agg(
        F.min_by(
            F.struct("TargetTableName", "DeltaHandle", "DeltaKeyColumns", "SourceProcessType"), ordering
        ).alias("__cfg")
    )
    return files.join(first, files["file_name"] == first["SourceFileName"], "left").select(
        "file_name",
        F.col("__cfg.TargetTableName").alias("TargetTableName"),
        F.col("__cfg.DeltaHandle").alias("DeltaHandle"),
        F.col("__cfg.DeltaKeyColumns").alias("DeltaKeyColumns"),
        F.col("__cfg.SourceProcessType").alias("SourceProcessType"),
    )


def assign_zone_paths(objects: DataFrame, systems: DataFrame, as_of, zone: str) -> DataFrame:
    """Landing, Staging, Archive and Quarantine paths per distinct object.

    Objects with an empty table name or an unknown system are left out.
    Containers are taken as stored; the dated zones end with the wall-clock
    minute of ``as_of`` in ``zone`` as ``yyyy/MM/dd/HH/mm``.
    """
    ts = as_of if isinstance(as_of, Column) else instant(as_of)
    minute = F.date_format(local_wall_clock(ts, zone), "yyyy/MM/dd/HH/mm")
    objs = objects.where(
        F.col("TargetTableName").isNotNull() & (F.col("TargetTableName") != "")
    ).select(*OBJECT_KEY).distinct()
    sys_side = _systems_side(
        systems, ("LandingContainer", "StagingContainer", "ArchiveContainer", "QuarantineContainer")
    )
    j = objs.join(sys_side, "SourceSystemCode", "inner")

    def zone_path(container: str, dated: bool) -> Column:
        parts = [F.col(container), F.col("SourceSystemCode"), F.col("TargetTableName")]
        if dated:
            parts.append(minute)
        return F.concat(*[F.concat(p, F.lit("/")) for p in parts[:-1]], parts[-1])

    return j.select(
        *OBJECT_KEY,
        zone_path("LandingContainer", False).alias("landing_path"),
        zone_path("StagingContainer", True).alias("staging_path"),
        zone_path("ArchiveContainer", True).alias("archive_path"),
        zone_path("QuarantineContainer", True).alias("quarantine_path"),
    )


def enabled_objects(objects: DataFrame) -> DataFrame:
    """Distinct object identities with ``IsEnabled = 'Y'`` and a non-empty table name."""
    return objects.where(
        (F.col("IsEnabled") == "Y") & F.col("TargetTableName").isNotNull() & (F.col("TargetTableName") != "")
    )
