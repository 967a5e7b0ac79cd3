"""Streams over arriving files: exactly-once drains, restarts, order-independent state."""

from __future__ import annotations

import datetime as dt

import pytest

from bronzeline.streaming import landing as streams

SCHEMA = "Id STRING, Name STRING, landing_file STRING, landing_row INT, landed_at TIMESTAMP"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def rows_for(file, n):
    return [(f"{file}-{i}", f"n{i}", file, i, dt.datetime(2024, 1, 1)) for i in range(n)]


def test_drain_loads_each_file_once_across_runs(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    land(spark, landing, rows_for("a", 3))
    streams.drain_landing(spark, landing, spark.createDataFrame([], SCHEMA).schema, bronze, ckpt)
    land(spark, landing, rows_for("b", 2))
    schema = spark.createDataFrame([], SCHEMA).schema
    streams.drain_landing(spark, landing, schema, bronze, ckpt)
    streams.drain_landing(spark, landing, schema, bronze, ckpt)
    loaded = streams.read_bronze_batches(spark, bronze)
    got = sorted((r["_meta_Source_Filename"], r["_meta_File_Row_Number"], r["Id"]) for r in loaded.collect())
    assert got == sorted([("a", i + 1, f"a-{i}") for i in range(3)] + [("b", i + 1, f"b-{i}") for i in range(2)])
    assert spark.read.parquet(landing).count() == 5


def test_interrupted_drain_resumes_without_duplicates(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for f in "abcd":
        land(spark, landing, rows_for(f, 4))
    schema = spark.createDataFrame([], SCHEMA).schema
    streams.drain_landing(spark, landing, schema, bronze, ckpt, files_per_batch=1, max_batches=1)
    streams.drain_landing(spark, landing, schema, bronze, ckpt, files_per_batch=1)
    streams.drain_landing(spark, landing, schema, bronze, ckpt, files_per_batch=1)
    counts = dict(
        streams.read_bronze_batches(spark, bronze).groupBy("_meta_Source_Filename").count().collect()
    )
    assert counts == {f: 4 for f in "abcd"}


def test_account_replica_does_not_depend_on_arrival_order(spark, scratch):
    schema = "account_id BIGINT, SYS_CHANGE_VERSION BIGINT, SYS_CHANGE_OPERATION STRING, changed_at TIMESTAMP"
    t = dt.datetime(2024, 1, 1)
    late_first = [(1, 9, "U", t), (2, 5, "D", t)]
    early_later = [(1, 3, "I", t), (1, 9, "U", t), (2, 2, "I", t), (3, 1, "I", t)]
    src = f"{scratch}/changes"
    spark.createDataFrame(late_first, schema).write.parquet(f"{src}/b=1")
    spark.createDataFrame(early_later, schema).write.parquet(f"{src}/b=2")
    stream = streams.landing_stream(spark, src, spark.createDataFrame([], schema).schema, files_per_batch=1)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.start_upsert_stream(streams.account_state(stream), out, ckpt)
    latest = streams.latest_rows(spark, out, ["account_id"])
    got = {r["account_id"]: (r["c"]["SYS_CHANGE_VERSION"], r["c"]["SYS_CHANGE_OPERATION"]) for r in latest.collect()}
    assert got == {1: (9, "U"), 2: (5, "D"), 3: (1, "I")}


def test_run_log_stream_applies_updates_from_later_batches(spark, scratch):
    schema = (
        "event_id BIGINT, event_time TIMESTAMP, event_kind STRING, Log_ID BIGINT, Parent_Log_ID STRING, "
        "Source_System_Code STRING, Notebook_Name STRING, Run_Status STRING, Run_Message STRING, Error_Message STRING"
    )
    t = dt.datetime(2024, 1, 1)
    first = [(1, t, "log_init", 1, "", "ERP", "nb", "InProgress", "Initialised", None)]
    second = [(2, t, "log_update", 1, None, "ERP", "nb", "Completed", "ok", None),
              (3, t, "log_update", 2, None, "ERP", "nb", "Completed", "orphan", None)]
    src = f"{scratch}/events"
    spark.createDataFrame(first, schema).write.parquet(f"{src}/b=1")
    spark.createDataFrame(second, schema).write.parquet(f"{src}/b=2")
    stream = streams.landing_stream(spark, src, spark.createDataFrame([], schema).schema, files_per_batch=1)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.start_upsert_stream(streams.run_log_state(stream), out, ckpt)
    log = streams.run_log_from_state(streams.latest_rows(spark, out, ["Notebook_Name", "Log_ID"])).collect()
    assert [(r["Log_ID"], r["Run_Status"], r["Run_Message"]) for r in log] == [(1, "Completed", "ok")]


def test_replayed_micro_batch_replaces_its_partial_output(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    land(spark, landing, rows_for("a", 3))
    schema = spark.createDataFrame([], SCHEMA).schema
    # Left-over output of a batch 0 that died part-way, made up for the test.
    streams.drain_landing(spark, landing, schema, bronze, f"{scratch}/other_ckpt")
    stale = streams.read_bronze_batches(spark, bronze).limit(1)
    stale.write.mode("overwrite").parquet(f"{bronze}/batch_id=0")
    streams.drain_landing(spark, landing, schema, bronze, ckpt)
    got = streams.read_bronze_batches(spark, bronze).groupBy("_meta_Source_Filename").count().collect()
    assert dict(got) == {"a": 3}


def test_drain_of_plain_files_takes_file_and_position_from_the_file(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    plain = "Id STRING, Name STRING"
    spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], plain).coalesce(1).write.parquet(f"{landing}/f1")
    schema = spark.createDataFrame([], plain).schema
    streams.drain_landing(spark, landing, schema, bronze, ckpt, file_col=None, position_col=None, drop_columns=())
    rows = streams.read_bronze_batches(spark, bronze).collect()
    assert sorted(r["_meta_File_Row_Number"] for r in rows) == [1, 2, 3]
    assert {r["_meta_Source_Filename"].rsplit("/", 2)[-2] for r in rows} == {"f1"}
    assert set(rows[0].asDict()) == {"Id", "Name", "_meta_Processed_Datetime", "_meta_Source_Filename",
                                     "_meta_File_Row_Number", "_meta_Surrogate_Unique_ID", "_meta_Hash_All_Columns"}


def test_small_files_share_a_micro_batch_and_large_ones_do_not(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], SCHEMA).schema
    for f in "abc":
        land(spark, f"{scratch}/landing", rows_for(f, 4))
    for limit, least, most in ((streams.BATCH_BYTES, 1, 1), (1, 3, 100)):
        monkeypatch.setattr(streams, "BATCH_BYTES", limit)
        streams.drain_landing(spark, f"{scratch}/landing", schema, f"{scratch}/bronze{limit}", f"{scratch}/ckpt{limit}")
        batches = spark.read.parquet(f"{scratch}/bronze{limit}")
        assert batches.count() == 12 and least <= batches.select("batch_id").distinct().count() <= most


@pytest.mark.parametrize("max_batches", [1, None])
def test_landed_files_share_listing_tasks(spark, scratch, monkeypatch, max_batches):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(setting), []
    whole_batch = streams.bronze_batch

    def noted(batch, *options):
        seen.append(int(batch.sparkSession.conf.get(setting)))
        return whole_batch(batch, *options)

    monkeypatch.setattr(streams, "bronze_batch", noted)
    land(spark, f"{scratch}/landing", rows_for("a", 3))
    schema = spark.createDataFrame([], SCHEMA).schema
    streams.drain_landing(
        spark, f"{scratch}/landing", schema, f"{scratch}/bronze", f"{scratch}/ckpt", max_batches=max_batches
    )
    assert seen and max(seen) <= 64
    assert spark.conf.get(setting) == before
