"""Near-duplicate vectors by PCA-ordered, tiled comparison.

Vectors are turned so that their first dimensions hold most of their length,
and cut into tiles. Two tiles are compared by their ``LEADING`` dimensions
first. The rest of a product is at most the product of the two vectors' lengths
in the remaining dimensions, so a pair whose sum stays below the threshold is
done; only for the others the remaining dimensions are added. No pair is missed
and none is guessed.

Equal vectors are one point with a weight. The tiles stay where they are stored:
block by block, ``BLOCK_BYTES`` of them are broadcast and met with every tile, so
nothing is shuffled. A task gives back, for each point, its number of links and
one link of a spanning forest, so a group of thousands of copies costs one row
each, not one for each pair. Work grows with the square of the number of
distinct vectors, memory and disk don't: a tile holds about ``TILE`` points.

Null and zero vectors, and those with null or non-finite components, link with
nothing. Vectors of different lengths are compared as if filled up with zeros.
Repeated ids are rows of their own. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.components import connected_components
from bronzeline.llm.storage import stored
from bronzeline.workspace import scratch_path

THRESHOLD = 0.9
TILE = 4096
STRIP = 1024
LEADING = 16
BLOCK_BYTES = 64 << 20
#: Rows of links that a task gathers before it adds them up.
GATHERED = 1_000_000


def _valid(vector) -> F.Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def principal_axes(df: DataFrame, dimensions: int) -> np.ndarray:
    """Orthogonal axes of the unit vectors in ``v``, the strongest first, from sums over all rows."""

    def sums(batches):
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            x = unit_rows(batch["v"], dimensions)
            total += x.T @ x
        yield pd.DataFrame({"total": [total.reshape(-1).tolist()]})

    # One small matrix per task, added up by position.
    parts = df.select("v").mapInPandas(sums, "total array<double>").select(F.posexplode("total").alias("at", "x"))
    added = parts.groupBy("at").agg(F.sum("x").alias("x")).toPandas().sort_values("at")
    if added.empty:
        return np.eye(dimensions)
    return np.linalg.eigh(added["x"].to_numpy().reshape(dimensions, -1))[1][:, ::-1]


def unit_rows(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision."""
    x = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        x[i, : len(v)] = v
    x /= np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose product reaches the threshold; strong dimensions come first."""
    rest = lambda x: np.sqrt((x[:, LEADING:] ** 2).sum(axis=1))
    product = a[:, :LEADING] @ b[:, :LEADING].T
    open_ = product + np.outer(rest(a), rest(b)) >= threshold - 1e-9
    count = np.count_nonzero(open_)
    if count > open_.size // 8:
        return np.nonzero(a @ b.T >= threshold)
    i, j = np.nonzero(open_)
    product = product[i, j] + np.einsum("ij,ij->i", a[i, LEADING:], b[j, LEADING:])
    near = product >= threshold
    return i[near], j[near]


def forest(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` points the smallest point that the links ``i``-``j`` lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_tiles(tiles: list[tuple[bytes, bytes, bytes]]) -> pd.DataFrame:
    """Links between the points of two tiles, or within one; a tile is its ids, weights and points."""
    ids = [np.frombuffer(x, np.int64) for x, _, _ in tiles]
    weights = [np.frombuffer(x, np.int64) for _, x, _ in tiles]
    points = [np.frombuffer(x).reshape(len(n), -1) for (_, _, x), n in zip(tiles, ids)]
    left, right = points[0], points[-1]
    within = len(ids) == 1
    shift = 0 if within else len(left)
    all_ids, all_weights = np.concatenate(ids), np.concatenate(weights)
    links, root = np.zeros(len(all_ids), np.int64), np.arange(len(all_ids))
    for start in range(0, len(right), STRIP):
        i, j = similar_pairs(left[: start + STRIP] if within else left, right[start : start + STRIP])
        j = j + start
        if within:
            i, j = i[i < j], j[i < j]
        j = j + shift
        links += np.bincount(i, all_weights[j], len(links)).astype(np.int64)
        links += np.bincount(j, all_weights[i], len(links)).astype(np.int64)
        every = np.arange(len(root))
        root = forest(np.concatenate([every, i]), np.concatenate([root, j]), len(root))
    linked = links > 0
    return pd.DataFrame({"point": all_ids[linked], "links": links[linked], "root": all_ids[root[linked]]})


def added_up(found: list[pd.DataFrame]) -> pd.DataFrame:
    """The links of several comparisons in one row per point."""
    every = pd.concat(found)
    points, at = np.unique(np.concatenate([every["point"], every["root"]]), return_inverse=True)
    point, root = at[: len(every)], at[len(every) :]
    links = np.bincount(point, every["links"], len(points)).astype(np.int64)
    return pd.DataFrame({"point": points, "links": links, "root": points[forest(point, root, len(points))]})


def compare_met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of all pairs of tiles that one task meets."""
    found, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            tiles = [(row.ids, row.weights, row.points), (row.other_ids, row.other_weights, row.other_points)]
            found.append(compare_tiles(tiles[:1] if row.tile == row.other else tiles))
            size += len(found[-1])
            if size > GATHERED:
                yield added_up(found)
                found, size = [], 0
    if size:
        yield added_up(found)


def tile_links(tiles: DataFrame, count: int, dimensions: int) -> DataFrame:
    """``point``, ``links`` and ``root`` from the comparison of every tile with every tile, itself included."""
    path = scratch_path(tiles.sparkSession, "vector-links")
    schema = "point long, links long, root long"
    step = max(1, BLOCK_BYTES // (TILE * dimensions * 8))
    # Of two tiles the smaller one is met by the other if their sum is odd, else the other way round: every pair
    # is compared once, and every tile meets about half of the others.
    once = "tile = other or (tile < other) = ((tile + other) % 2 = 0)"
    for start in range(0, count, step):
        block = tiles.where(F.col("tile").between(start, start + step - 1)).select(
            F.col("tile").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("ids", "weights", "points")]
        )
        met = tiles.crossJoin(F.broadcast(block)).where(once)
        met.mapInPandas(compare_met, schema).write.mode("append").parquet(path)
    return tiles.sparkSession.read.schema(schema).parquet(path)


def linked_vectors(df: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``."""
    vector = F.col("embedding")
    doubles = F.when(_valid(vector), F.transform(vector, lambda x: x.cast("double") + F.lit(0.0)))
    rows = stored(df.select("vec_id", doubles.alias("v"), F.xxhash64(doubles).alias("point")), "vectors")
    # A point is known by its hash; vectors that differ only in sign of zero are equal.
    points = rows.where("v is not null").groupBy("point").agg(F.count(F.lit(1)).alias("weight"), F.first("v").alias("v"))
    points = stored(points, "points")
    size = points.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("d")).first()
    tiles, dimensions = max(1, -(-size["n"] // TILE)), max(size["d"] or 1, 1)
    axes = principal_axes(points, dimensions)

    def tile(group: pd.DataFrame) -> pd.DataFrame:
        turned = unit_rows(group["v"], dimensions) @ axes
        return pd.DataFrame({
            "tile": group["tile"].iloc[:1], "ids": [group["point"].to_numpy(np.int64).tobytes()],
            "weights": [group["weight"].to_numpy(np.int64).tobytes()], "points": [np.ascontiguousarray(turned).tobytes()],
        })

    made = points.withColumn("tile", F.pmod("point", F.lit(tiles)).cast("long")).groupBy("tile")
    made = made.applyInPandas(tile, "tile long, ids binary, weights binary, points binary")
    # One file for each tile, so that the comparisons spread over all tasks.
    path = scratch_path(df.sparkSession, "tiles")
    made.write.option("maxRecordsPerFile", 1).parquet(path)
    found = tile_links(df.sparkSession.read.schema(made.schema).parquet(path), tiles, dimensions)

    groups = connected_components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    named = (
        rows.select("vec_id", F.when(F.col("v").isNotNull(), F.col("point")).alias("point"))
        .join(points.select("point", "weight"), "point", "left").join(links, "point", "left")
        .join(groups.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("group", F.coalesce("component", "point"))
    )
    first = named.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return named.join(first, "group", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
