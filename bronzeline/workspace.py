"""Where jobs keep intermediate tables, and small file-system helpers.

Intermediate tables go below the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach, so a
job survives the loss of any executor. The folder is read from the session and
never chosen here.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: intermediate tables need a shared folder"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/bronzeline/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def instant(value) -> Column:
    """A TIMESTAMP literal for an aware ``datetime`` or ISO text with an offset.

    Built from microseconds since the epoch so the session time zone plays no part.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError("an instant needs a time zone; pass an aware datetime")
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


# --- Hadoop file-system helpers (work on any Hadoop-compatible path) -------------


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a pattern with ``*``."""
    fs, hpath = _fs_and_path(spark, pattern)
    return bool(len(fs.globStatus(hpath) or []))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``, for comparing two locations."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible data file at any depth."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_and_path(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def file_stats(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """One row per data file below ``path``: ``path`` and ``length`` in bytes.

    Runs as a Spark job over the file listing; file contents are not read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder`` that aren't hidden."""
    fs, hpath = _fs_and_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return [n for n in names if not n.startswith(("_", "."))]


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new one-line file of ASCII text; raises when the file exists."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.writeBytes(text + "\n")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return stream.readLine()
    finally:
        stream.close()
