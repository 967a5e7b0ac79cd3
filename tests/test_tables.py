"""Appends, overwrites, upserts and compaction on Parquet folders."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bronzeline.operators import tables
from bronzeline.plans.bronze import load_or_quarantine, load_or_quarantine_batches
from bronzeline.plans.maintenance import compact_location

SCHEMA = "id BIGINT, name STRING, amount BIGINT"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_append_checked_creates_then_appends_with_missing_columns_null(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a", 1.5)], "id BIGINT, name STRING, amount DOUBLE")
    assert tables.append_checked(spark, first, path) == {"rows_inserted": 1}
    second = spark.createDataFrame([("b", 2)], "name STRING, id BIGINT")
    assert tables.append_checked(spark, second, path) == {"rows_inserted": 1}
    assert rows_of(spark.read.parquet(path)) == [(1, "a", 1.5), (2, "b", None)]


def test_append_checked_refuses_unknown_column_and_leaves_table(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], "id BIGINT, name STRING").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.append_checked(spark, spark.createDataFrame([(2, "b", "x")], "id BIGINT, name STRING, extra STRING"), path)
    # Names compare case-sensitively.
    with pytest.raises(tables.SchemaMismatch):
        tables.append_checked(spark, spark.createDataFrame([(2,)], "ID BIGINT"), path)
    assert rows_of(spark.read.parquet(path)) == [(1, "a")]


def test_append_evolving_widens_older_rows_read_null(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], "id BIGINT, name STRING").write.parquet(path)
    tables.append_evolving(spark, spark.createDataFrame([(2, "b", "new")], "id BIGINT, name STRING, extra STRING"), path)
    got = tables.read_evolving(spark, path).select("id", "name", "extra")
    assert rows_of(got) == [(1, "a", None), (2, "b", "new")]


def test_overwrite_writes_new_location_and_refuses_same(spark, scratch):
    src, dst = f"{scratch}/t", f"{scratch}/t2"
    spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, name STRING").write.parquet(src)
    batch = spark.createDataFrame([(3, "c")], "id BIGINT, name STRING")
    with pytest.raises(tables.SameLocation):
        tables.overwrite_table(spark, batch, src, src)
    with pytest.raises(tables.SchemaMismatch):
        tables.overwrite_table(spark, batch.withColumn("x", F.lit(1)), src, dst)
    tables.overwrite_table(spark, batch, src, dst)
    assert rows_of(spark.read.parquet(dst)) == [(3, "c")]
    assert len(rows_of(spark.read.parquet(src))) == 2


def upsert_rows(spark, scratch, target, source, name="out", **kw):
    t = f"{scratch}/target"
    spark.createDataFrame(target, SCHEMA).write.mode("overwrite").parquet(t)
    out = f"{scratch}/{name}"
    metrics = tables.upsert_table(spark, t, spark.createDataFrame(source, SCHEMA), ["id"], out, **kw)
    return rows_of(spark.read.parquet(out)), metrics


def test_upsert_source_null_wins_null_keys_never_match(spark, scratch):
    target = [(1, "a", 10), (2, "b", 20), (None, "t-null", 1)]
    source = [(2, None, None), (3, "c", 30), (None, "s-null", 2)]
    got, metrics = upsert_rows(spark, scratch, target, source)
    assert [r for r in got if r[0] is not None] == [(1, "a", 10), (2, None, None), (3, "c", 30)]
    assert sorted(r[1] for r in got if r[0] is None) == ["s-null", "t-null"]
    assert metrics == {"rows_inserted": 2, "rows_updated": 1, "rows_deleted": 0, "rows_affected": 3}


def test_upsert_refuses_repeated_source_key(spark, scratch):
    with pytest.raises(tables.DuplicateSourceKey):
        upsert_rows(spark, scratch, [(1, "a", 1)], [(1, "x", 1), (1, "y", 2)])


def test_upsert_creates_missing_target(spark, scratch):
    out = f"{scratch}/out"
    source = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    metrics = tables.upsert_table(spark, f"{scratch}/absent", source, ["id"], out)
    assert metrics["rows_inserted"] == 1 and rows_of(spark.read.parquet(out)) == [(1, "a", 1)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(st.integers(0, 20), st.text(max_size=3), max_size=12),
    st.dictionaries(st.integers(0, 20), st.text(max_size=3), max_size=12),
)
def test_upsert_is_idempotent(spark, tmp_path_factory, target, source):
    scratch = str(tmp_path_factory.mktemp("upsert"))
    t_rows = [(k, v, None) for k, v in target.items()]
    s_rows = [(k, v, None) for k, v in source.items()]
    once, _ = upsert_rows(spark, scratch, t_rows, s_rows, "once")
    twice_target = f"{scratch}/once"
    out = f"{scratch}/twice"
    tables.upsert_table(spark, twice_target, spark.createDataFrame(s_rows, SCHEMA), ["id"], out)
    assert rows_of(spark.read.parquet(out)) == once
    expected = {**{k: v for k, v in target.items()}, **{k: v for k, v in source.items()}}
    assert once == sorted(((k, v, None) for k, v in expected.items()), key=lambda t: t[0])


def test_compaction_keeps_rows_and_refuses_same_location(spark, scratch):
    src = f"{scratch}/small"
    df = spark.range(3000).select("id", (F.col("id") % 5).alias("p"), F.lit("x").alias("s"))
    df.repartition(30).write.partitionBy("p").parquet(src)
    with pytest.raises(tables.SameLocation):
        tables.compact_table(spark, src, src)
    stats = compact_location(spark, src, f"{scratch}/big", ["p"])
    assert stats["rows_before"] == stats["rows_after"] == 3000
    assert stats["files_after"] <= stats["files_before"]
    got = spark.read.parquet(f"{scratch}/big").select("id", "p", "s")
    assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0


def test_compaction_to_small_files_never_adds_files_and_splits_large_partitions(spark, scratch):
    src = f"{scratch}/many"
    df = spark.range(20000).select("id", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 20).alias("p"))
    df.repartition(6).where("p = 0").write.partitionBy("p").parquet(src)
    df.where("p is null or p != 0").coalesce(1).write.mode("append").partitionBy("p").parquet(src)
    stats = compact_location(spark, src, f"{scratch}/fewer", ["p"], target_bytes=10_000)
    assert stats["rows_before"] == stats["rows_after"] == 20000
    assert stats["files_after"] <= stats["files_before"]
    got = spark.read.parquet(f"{scratch}/fewer").select("id", "p")
    assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0
    assert got.where("p = 0").select(F.input_file_name()).distinct().count() > 1


def test_load_or_quarantine_checks_names_first(spark, scratch):
    # Staged batches made up for the test; the second brings a column the table lacks.
    bronze, good, bad = f"{scratch}/bronze", f"{scratch}/good", f"{scratch}/bad"
    spark.createDataFrame([], "a STRING, b STRING").write.parquet(bronze)
    spark.createDataFrame([("1",)], "b STRING").write.parquet(good)
    spark.createDataFrame([("1", "2", "3")], "a STRING, b STRING, rerun_of STRING").write.parquet(bad)
    assert load_or_quarantine(spark, good, bronze, f"{scratch}/q1") == {"outcome": "loaded", "rows": 1}
    assert load_or_quarantine(spark, bad, bronze, f"{scratch}/q2") == {"outcome": "quarantined", "rows": 1}
    assert rows_of(spark.read.parquet(bronze)) == [(None, "1")]
    assert spark.read.parquet(f"{scratch}/q2").count() == 1


def test_upsert_preserves_listed_columns_and_keeps_target_only_ones(spark, scratch):
    target = spark.createDataFrame([(1, "a", "2024-01-01", "t1")], "id BIGINT, name STRING, processed STRING, extra STRING")
    source = spark.createDataFrame([(1, "b", "2024-02-02"), (2, "c", "2024-02-02")], "id BIGINT, name STRING, processed STRING")
    got = sorted(tuple(r) for r in tables.upsert_actions(target, source, ["id"], preserve=("processed",))
                 .drop(tables.ACTION).collect())
    assert got == [(1, "b", "2024-01-01", "t1"), (2, "c", "2024-02-02", None)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 15)), st.text(max_size=2)), max_size=15),
    st.dictionaries(st.one_of(st.integers(0, 15)), st.text(max_size=2), max_size=10),
    st.lists(st.text(max_size=2), max_size=3),
)
def test_broadcast_and_shuffled_upserts_agree(spark, target, source, null_key_names):
    t = spark.createDataFrame([(k, v, 1) for k, v in target], SCHEMA)
    s = spark.createDataFrame([(k, v, 2) for k, v in source.items()] + [(None, n, 3) for n in null_key_names], SCHEMA)
    shuffled = tables.upsert_actions(t, s, ["id"])
    broadcast = tables.upsert_actions(t, s, ["id"], broadcast_source=True)
    assert rows_of(shuffled) == rows_of(broadcast)
    plan = broadcast._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_append_checked_refuses_lossy_types_before_writing(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a")], "id BIGINT, name STRING").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.append_checked(spark, spark.createDataFrame([("x", "b")], "id STRING, name STRING"), path)
    tables.append_checked(spark, spark.createDataFrame([(2, "b")], "id INT, name STRING"), path)
    assert rows_of(spark.read.parquet(path)) == [(1, "a"), (2, "b")]


def test_many_staged_batches_load_or_go_to_quarantine_with_few_writes(spark, scratch, monkeypatch):
    staged, bronze, quarantine = f"{scratch}/staged", f"{scratch}/bronze", f"{scratch}/quarantine"
    spark.createDataFrame([], "id BIGINT, name STRING").write.parquet(bronze)
    fits = spark.range(40).selectExpr("id", "concat('in/', id % 20) as batch")
    fits.repartition("batch").write.partitionBy("batch").parquet(staged)
    odd = spark.createDataFrame([(1, "x", "in/bad"), (2, None, "in/bad"), (3, "y", "worse")], "id BIGINT, extra STRING, batch STRING")
    odd.write.mode("append").partitionBy("batch").parquet(staged)
    spark.createDataFrame([], "id BIGINT").write.parquet(f"{staged}/batch=none")
    writes = []
    append = tables.append_checked
    monkeypatch.setattr("bronzeline.plans.bronze.append_checked", lambda *a: writes.append(a) or append(*a))
    report = rows_of(load_or_quarantine_batches(spark, staged, bronze, quarantine))
    expected = [(f"in/{n}", "loaded", 2) for n in range(20)]
    expected += [("in/bad", "quarantined", 2), ("worse", "quarantined", 1), ("none", "loaded", 0)]
    assert report == sorted(expected) and len(writes) == 2
    assert rows_of(spark.read.parquet(bronze)) == [(n, None) for n in range(40)]
    assert rows_of(spark.read.parquet(quarantine).select("id", "extra", "batch")) == rows_of(odd)


def test_compaction_copies_stored_files_in_order(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    for n in range(3):
        spark.range(n * 100, n * 100 + 100).coalesce(1).write.mode("append").parquet(src)
    assert tables.compact_table(spark, src, dst)["files_after"] == 1
    ids = [r["id"] for r in spark.read.parquet(dst).collect()]
    starts = [ids[n] for n in (0, 100, 200)]
    assert sorted(starts) == [0, 100, 200] and ids == [s + i for s in starts for i in range(100)]
