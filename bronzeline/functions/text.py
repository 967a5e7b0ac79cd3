"""Column expressions that render typed values as text.

Bronze tables store every value as text. The forms are fixed so that a value
hashes and compares the same way whatever the session time zone is:

* integers as plain digits, a minus sign when negative;
* dates as ``yyyy-MM-dd``;
* booleans as ``true`` / ``false``;
* decimals with their declared scale and no grouping;
* timestamps in UTC as ``yyyy-MM-dd HH:mm:ss`` followed by ``.`` and the
  fraction without trailing zeros when the fraction is not zero;
* strings unchanged.

All helpers return JVM-side expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``.

    Built from the instant's microseconds since the epoch, so the result does
    not depend on the session time zone (a cast would go through it, and lose
    the fall-back hour of a zone with daylight saving).
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone`` (IANA name), as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a column of type ``dtype`` in the Bronze text forms; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        # NTZ text drops trailing zeros of the fraction and the fraction when whole.
        return utc_wall_clock(c).cast("string")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(c.isNotNull(), F.to_json(c))
    return c.cast("string")


def columns_as_text(df, names=None) -> list[Column]:
    """``value_as_text`` for each named column (all by default), keeping names."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(names) if names is not None else list(fields)
    return [value_as_text(F.col(_quote(n)), fields[n]).alias(n) for n in names]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """A column reference that is safe for names with dots, spaces or backticks."""
    return F.col(_quote(name))


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or text that is empty after trimming, else the text."""
    return F.when(F.trim(c) != "", c)
