"""Row numbering, row hashes and the Bronze load, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bronzeline.operators.lineage import add_lineage, number_rows, row_hash
from bronzeline.operators.normalize import HeaderCollision, cast_all_to_string
from bronzeline.plans.bronze import NoInputFiles, ingest_bronze, ingest_opportunity_batch

AS_OF = dt.datetime(2024, 12, 31, 13, 5, tzinfo=dt.timezone.utc)


def sha(values):
    return hashlib.sha256("||".join(v for v in values if v is not None).encode("utf-8")).hexdigest()


def test_number_rows_is_gap_free_with_ties_and_a_hot_key(spark):
    # One key holds most rows, several rows tie exactly, one key is NULL.
    rows = [("hot", i % 3) for i in range(500)] + [("a", 1), ("a", 1), ("b", 0), (None, 5)]
    df = spark.createDataFrame(rows, "k STRING, pos INT")
    out = number_rows(df, ["k", "pos"], "rn", num_partitions=7).collect()
    numbers = sorted(r["rn"] for r in out)
    assert numbers == list(range(1, len(rows) + 1))
    ordered = [(r["k"], r["pos"]) for r in sorted(out, key=lambda r: r["rn"])]
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    assert ordered == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "é", "z/1"]), st.integers(0, 5)), min_size=0, max_size=60))
def test_number_rows_property(spark, rows):
    df = spark.createDataFrame(rows, "f STRING, r INT")
    out = number_rows(df, ["f", "r"], "n", num_partitions=3).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(rows) + 1))
    by_n = [(r["f"], r["r"]) for r in sorted(out, key=lambda r: r["n"])]
    assert by_n == sorted(rows, key=lambda t: (t[0].encode("utf-8"), t[1]))


def test_row_hash_skips_nulls_keeps_empty_and_depends_on_order(spark):
    df = spark.createDataFrame(
        [("a", None, "b"), ("a", "b", None), ("a", "", "b"), ("b", "a", None)], "c1 STRING, c2 STRING, c3 STRING"
    )
    hashes = [r[0] for r in df.select(row_hash(df)).collect()]
    assert hashes[0] == hashes[1] == sha(["a", "b"])
    assert hashes[2] == sha(["a", "", "b"]) != hashes[0]
    assert hashes[3] != hashes[0]


def test_text_forms_do_not_depend_on_session_time_zone(spark):
    df = spark.sql(
        "SELECT timestamp'2024-03-10 07:30:00.120' AS ts, 12345678901 AS n, date'2024-02-29' AS d, "
        "CAST(-5.5 AS DECIMAL(18,2)) AS m, true AS b"
    )
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = cast_all_to_string(df).first().asDict()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    in_utc = cast_all_to_string(df).first().asDict()
    assert in_utc["ts"] == "2024-03-10 07:30:00.12"
    assert in_new_york["n"] == "12345678901" and in_utc["m"] == "-5.50" and in_utc["b"] == "true"
    assert in_utc["d"] == "2024-02-29"


def test_add_lineage_numbers_by_key_and_stamps_constants(spark):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b")], "id BIGINT, v STRING")
    out = add_lineage(df, "ERP/dbo/t", AS_OF, order_by=["id"]).orderBy("id").collect()
    assert [r["_meta_File_Row_Number"] for r in out] == [1, 2, 3]
    assert {r["_meta_Source_Filename"] for r in out} == {"ERP/dbo/t"}
    assert out[1]["_meta_Hash_All_Columns"] == sha(["2", "b"])
    assert out[0]["_meta_Hash_All_Columns"] == sha(["1"])
    assert len({r["_meta_Surrogate_Unique_ID"] for r in out}) == 3


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ingest_bronze_matches_brute_force(spark, dataset):
    from tests.conftest import data_root

    folder = str(data_root() / dataset)
    bronze = ingest_opportunity_batch(spark, folder, as_of=AS_OF).collect()
    table = pq.read_table(f"{folder}/landing_opportunity.parquet").to_pylist()
    source_cols = [c for c in table[0] if c not in ("landing_file", "landing_row", "landed_at")]
    ordered = sorted(table, key=lambda r: (r["landing_file"].encode("utf-8"), r["landing_row"]))
    expected = {
        i + 1: (tuple(r[c] for c in source_cols), sha([r[c] for c in source_cols]))
        for i, r in enumerate(ordered)
    }
    assert len(bronze) == len(table)
    for row in bronze:
        values, digest = expected[row["_meta_File_Row_Number"]]
        assert tuple(row[c] for c in source_cols) == values
        assert row["_meta_Hash_All_Columns"] == digest
    assert len({r["_meta_Surrogate_Unique_ID"] for r in bronze}) == len(bronze)
    stamps = {r["_meta_Processed_Datetime"] for r in bronze}
    assert stamps == {dt.datetime(2024, 12, 31, 13, 5)}


def test_ingest_bronze_archives_stages_and_marks(spark, sf0001, scratch):
    batch = spark.read.parquet(f"{sf0001}/landing_opportunity.parquet")
    result = ingest_bronze(spark, batch, scratch, "CRM", "opportunity", "lbl", AS_OF)
    assert result["rows_inserted"] == batch.count()
    for zone in ("staging_path", "archive_path"):
        copy = spark.read.parquet(result[zone])
        assert copy.exceptAll(batch).count() == 0 and batch.exceptAll(copy).count() == 0
    assert result["staging_path"].endswith("Staging/CRM/opportunity/2025/01/01/00/05")
    marker = spark.read.parquet(f"{scratch}/Tables/load_marker").collect()
    assert [(m["table_Name"], m["LastRunTimeStamp"]) for m in marker] == [
        ("crm_opportunity", "2024-12-31T13:05:00Z")
    ]


def test_ingest_bronze_fails_without_rows(spark, sf0001, scratch):
    empty = spark.read.parquet(f"{sf0001}/landing_opportunity.parquet").limit(0)
    with pytest.raises(NoInputFiles):
        ingest_bronze(spark, empty, scratch, "CRM", "opportunity", "lbl", AS_OF)


def test_ingest_bronze_raises_on_header_collision(spark, scratch):
    # 'a b' and 'a-b' both clean to 'a_b'.
    batch = spark.createDataFrame([("x", "y", "f", 0)], "`a b` STRING, `a-b` STRING, landing_file STRING, landing_row INT")
    with pytest.raises(HeaderCollision):
        ingest_bronze(spark, batch, scratch, "CRM", "t", "lbl", AS_OF, drop_columns=("landing_file", "landing_row"))


def test_number_rows_plan_has_no_single_partition_exchange_over_rows(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    plan = number_rows(df, ["k", "id"], "rn")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_file_drop_fails_when_no_file_matches(spark, scratch):
    from bronzeline.plans.bronze import load_file_drop

    spark.createDataFrame([("1",)], "id STRING").write.option("header", "true").csv(f"{scratch}/drops/other")
    with pytest.raises(NoInputFiles):
        load_file_drop(spark, f"{scratch}/drops", "opportunity", f"{scratch}/lh", "DOCS", "opportunity", "lbl", AS_OF)


def test_overwrite_mode_writes_a_new_version_and_keeps_the_old(spark, sf0001, scratch):
    batch = spark.read.parquet(f"{sf0001}/landing_opportunity.parquet")
    first = ingest_bronze(spark, batch, scratch, "CRM", "opportunity", "lbl", AS_OF)
    later = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    second = ingest_bronze(spark, batch.limit(10), scratch, "CRM", "opportunity", "lbl", later, mode="overwrite")
    assert second["bronze_path"] != first["bronze_path"]
    assert spark.read.parquet(second["bronze_path"]).count() == 10
    assert spark.read.parquet(first["bronze_path"]).count() == batch.count()


def test_quarantine_and_staging_folders_differ():
    from bronzeline.plans.zones import Zones

    z = Zones("/lake", "CRM", "opportunity", AS_OF)
    assert len({z.landing, z.staging, z.archive, z.quarantine}) == 4
    assert z.quarantine == "Quarantine/CRM/opportunity/2025/01/01/00/05"


def test_stream_drain_and_batch_load_agree(spark, sf0001, scratch):
    from bronzeline.streaming import landing as streams

    batch = spark.read.parquet(f"{sf0001}/landing_opportunity.parquet")
    batch.repartition("landing_file").write.parquet(f"{scratch}/landing")
    streams.drain_landing(spark, f"{scratch}/landing", batch.schema, f"{scratch}/bronze", f"{scratch}/ckpt")
    drained = streams.read_bronze_batches(spark, f"{scratch}/bronze")
    loaded = ingest_opportunity_batch(spark, sf0001, as_of=AS_OF)
    cols = [c for c in drained.columns if not c.startswith("_meta_")] + ["_meta_Hash_All_Columns"]
    assert drained.select(cols).exceptAll(loaded.select(cols)).count() == 0
    assert loaded.select(cols).exceptAll(drained.select(cols)).count() == 0


def test_promoting_an_empty_batch_copies_nothing(spark, sf0001, scratch):
    from bronzeline.plans.bronze import promoted_batch_report
    from bronzeline.plans.zones import Zones

    empty = spark.read.parquet(f"{sf0001}/landing_opportunity.parquet").limit(0)
    zones = Zones(scratch, "CRM", "opportunity", AS_OF)
    assert promoted_batch_report(spark, empty, zones).count() == 0
    assert not os.path.exists(zones.files(zones.archive))
