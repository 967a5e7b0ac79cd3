"""Shards: balance, complete slots and few moves."""

from collections import Counter, defaultdict
import zlib

import pytest

from bronzeline.llm.sharding import assign_shards, balanced_shards, fill_shards
from bronzeline.workspace import read_table


def _complete(rows: list, shards: int) -> None:
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_shards_are_balanced_and_complete(spark, request, table):
    docs = read_table(spark, request.getfixturevalue(table), "documents")
    rows = balanced_shards(docs).collect()
    _complete(rows, 8)
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(docs, n).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    # A ninth must move; hashing by remainder would move eight ninths.
    assert 20_000 / 9 * 0.95 < moved < 20_000 * 0.45


def test_overflow_continues_clockwise():
    runs = fill_shards({3: 100}, shards=4, virtual_nodes=8, cells=16)
    assert sorted((r["high"] - r["low"]) for r in runs) == [25] * 4
    assert {(r["low"], r["high"]) for r in runs} == {(k, k + 25) for k in (0, 25, 50, 75)}


def test_one_id_on_all_rows(spark):
    docs = spark.range(1000).selectExpr("cast(5 as long) as doc_id", "'same' as text")
    _complete(assign_shards(docs, 7).collect(), 7)


def test_odd_rows(odd_rows, no_rows):
    rows = balanced_shards(odd_rows).collect()
    _complete(rows, 8)
    assert {r["size"] for r in rows if r["doc_id"] in (3, 4)} == {1}
    assert balanced_shards(no_rows).count() == 0
