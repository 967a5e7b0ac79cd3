"""Tables that are replaced while others read them."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bronzeline.operators.tables import SchemaMismatch
from bronzeline.operators.versions import current_path, load_table, read_current


def _ids(spark, table):
    return sorted(r["id"] for r in read_current(spark, table).collect())


def _rows(spark, *ids):
    return spark.createDataFrame([(i, f"row {i}") for i in ids], "id BIGINT, name STRING")


def test_readers_always_find_the_current_version(spark, scratch):
    table = f"{scratch}/Tables/t"
    load_table(spark, _rows(spark, 1, 2), table)
    assert current_path(spark, table) == table
    load_table(spark, _rows(spark, 3), table, "overwrite")
    assert _ids(spark, table) == [3]
    load_table(spark, _rows(spark, 4, 4), table)
    assert _ids(spark, table) == [3, 4, 4]
    for _ in range(2):  # repeating a reload changes nothing
        load_table(spark, _rows(spark, 5), table, "overwrite")
        assert _ids(spark, table) == [5]
    load_table(spark, _rows(spark, 6).limit(0), table, "overwrite")
    assert _ids(spark, table) == [] and read_current(spark, table).columns == ["id", "name"]
    load_table(spark, _rows(spark, 7), table)
    assert _ids(spark, table) == [7]


def test_a_failed_reload_changes_nothing(spark, scratch):
    table = f"{scratch}/Tables/t"
    load_table(spark, _rows(spark, 1), table, "overwrite")
    with pytest.raises(SchemaMismatch):
        load_table(spark, _rows(spark, 2).withColumn("more", F.lit(1)), table, "overwrite")
    with pytest.raises(PySparkException):
        load_table(spark, _rows(spark, 2).withColumn("id", F.raise_error(F.lit("stopped")).cast("bigint")), table, "overwrite")
    with pytest.raises(ValueError, match="mode"):
        load_table(spark, _rows(spark, 2), table, "replace")
    assert _ids(spark, table) == [1]
    load_table(spark, _rows(spark, 3), table)
    assert _ids(spark, table) == [1, 3]
