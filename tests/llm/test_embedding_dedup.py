"""Linked vectors against the cosines of all pairs."""

import numpy as np
import pytest

from bronzeline.llm import embedding_dedup
from bronzeline.llm.components import connected_components


def _expected(rows: list[tuple[int, list | None]]) -> dict[int, tuple[int, int]]:
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None for x in v) and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = list(good)
    width = max(map(len, good.values()))
    x = np.array([np.pad(good[i], (0, width - len(good[i]))) for i in ids])
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    root = np.arange(len(ids))
    for _ in ids:
        root = np.array([root[near[k]].min() for k in range(len(ids))])
    order = {k: min(ids[m] for m in np.flatnonzero(root == k)) for k in set(root.tolist())}
    found = {i: (int(near[k].sum()) - 1, order[root[k]]) for k, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("tile", [16, 4096])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(15):
        centre = rng.normal(size=24)
        for _ in range(rng.integers(1, 12)):
            rows.append((centre + rng.normal(size=24) * rng.choice([0.0, 0.2, 0.35])).tolist())
    rows += [rows[0]] * 30 + [[2 * x for x in rows[0]]]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] + [0.0] * 22, [float("inf")] + [1.0] * 23, [1.0, 0.0], [-0.0, 1e-200]]
    order = rng.permutation(len(rows)).tolist()
    table = list(zip(order, rows))
    got = embedding_dedup.linked_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == _expected(table)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got) and len(got) == len(table)


def test_tiles_met_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 8)
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 8 * 6 * 8 * 3)
    monkeypatch.setattr(embedding_dedup, "GATHERED", 5)
    compared = []
    meet = embedding_dedup.tile_links
    monkeypatch.setattr(embedding_dedup, "tile_links", lambda *a: compared.append(a[1]) or meet(*a))
    rng = np.random.default_rng(9)
    table = [(i, rng.normal(size=6).tolist()) for i in range(90)]
    got = embedding_dedup.linked_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == _expected(table)
    assert compared == [12]


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, kept int")
    assert embedding_dedup.linked_vectors(nothing).count() == 0
    bad = spark.createDataFrame([(1, None, 0), (2, [0.0], 0)], nothing.schema)
    assert [tuple(r) for r in embedding_dedup.linked_vectors(bad).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    edges = spark.createDataFrame(chain + star + ring + [(7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert len(found) == 61 + 59 + 9 and len({found[n] for n in range(100, 161)}) == 1
    assert len({found[n] for n in range(1, 60)}) == 1 and len(set(found.values())) == 3
