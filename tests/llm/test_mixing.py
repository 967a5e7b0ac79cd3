"""Mixing against targets worked out by hand, and the order of training."""

import re

import pytest

from bronzeline.llm.mixing import mix_report, mix_sources, mixed_documents
from bronzeline.workspace import read_table


def _targets(sizes: dict[str | None, int], epochs: float = 1.5) -> dict[str | None, float]:
    """Share by weight; whoever is above twice its size stops there and the excess is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = epochs * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_sources_come_near_their_targets(spark, request, table):
    docs = read_table(spark, request.getfixturevalue(table), "documents")
    words = docs.select("doc_id", "source", "text").toPandas()
    words["size"] = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in words["text"]]
    words["source"] = words["source"].astype(object).where(words["source"].notna(), None)
    sizes = {s: int(words["size"][[x == s for x in words["source"]]].sum()) for s in set(words["source"])}
    targets = _targets(sizes)
    got = mix_report(docs).toPandas()
    assert len(got) == len(words) and sorted(got["size"]) == sorted(words["size"])
    assert (got["taken"] <= 2 * got["size"]).all()
    for source, size in sizes.items():
        rows = got[(got["source_size"] == size) & ((got["target"] - targets[source]).abs() < 1e-6 * size + 1e-6)]
        assert len(rows) and abs(rows["taken"].sum() - targets[source]) <= words["size"].max()


def test_reruns_and_other_partitions_give_the_same_mix(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    first, second = (sorted(map(tuple, mix_report(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == second


def test_rising_sources_come_late_and_falling_ones_early(spark):
    rows = [(i, "ten words " * 5, "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times = mix_sources(docs).selectExpr("doc_id % 3 as source", "explode(times) as time").groupBy("source").avg("time")
    mean = {r["source"]: r["avg(time)"] for r in times.collect()}
    # The first source's weight doubles and more, the second's falls as much, the third's stays.
    assert mean[0] > 0.56 and mean[1] < 0.44 and abs(mean[2] - 0.5) < 0.02


def test_the_mix_holds_every_taken_copy(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in mix_report(docs).collect() if r["taken"]}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.where("n_chars > 0").groupBy("doc_id").count().collect()} == taken


def test_odd_rows(odd_rows, no_rows):
    got = mix_report(odd_rows)
    assert got.count() == odd_rows.count() and got.where("target is null or taken > 2 * size").count() == 0
    assert mixed_documents(odd_rows).columns == odd_rows.columns and mixed_documents(odd_rows).count() > 0
    assert mix_report(no_rows).count() == mixed_documents(no_rows).count() == 0
