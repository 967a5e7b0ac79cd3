"""Consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring cut into ``CELLS``
cells; a row belongs to the first point clockwise of its key's hash. A shard
takes rows up to its load bound; rows beyond it continue clockwise to the next
shard with room. The bounds add up to the number of rows, so shard sizes
differ by one row at most, and only the overflow leaves its place on the ring
when rows or shards are added.

Scale: one column-pruned scan counts rows per cell (at most ``CELLS`` counts
reach Spark's driver), then rows are numbered inside their cell, which is a
few thousandths of a percent of the table, so no shard passes through one
task. Text is hashed during the scan and never shuffled.

Null keys are spread by their text. Repeated rows are rows of their own. An
empty table gives an empty result. Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 4096


def ring_points(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node in ring order; a shard's points never depend on the others."""
    at = lambda shard, node: int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells
    return sorted((at(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_shards(counts: dict[int, int], shards: int, virtual_nodes: int, cells: int = CELLS) -> list[dict]:
    """Give runs of each cell's rows to shards: ``cell``, ranks ``low`` to ``high``, ``shard``, first ``slot``.

    A cell's own shard comes first. What it has no room for continues
    clockwise, after every shard has taken the rows of its own cells.
    """
    total = sum(counts.values())
    bound = [total // shards + (s < total % shards) for s in range(shards)]
    taken, runs, rest = [0] * shards, [], []
    points = ring_points(shards, virtual_nodes, cells)

    def give(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, bound[shard] - taken[shard])
        if n > 0:
            runs.append({"cell": cell, "low": low, "high": low + n, "shard": shard, "slot": taken[shard]})
            taken[shard] += n
        return low + n

    at = 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell:
            at += 1
        low = give(cell, 0, counts[cell], points[at % len(points)][1])
        if low < counts[cell]:
            rest.append((cell, low, counts[cell], at))
    for cell, low, high, at in rest:
        while low < high:
            at += 1
            low = give(cell, low, high, points[at % len(points)][1])
    return runs


def assign_shards(df: DataFrame, shards: int = 8, virtual_nodes: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there."""
    key = F.coalesce(F.xxhash64("doc_id"), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(key)
    cell = F.pmod(key, F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["n"] for r in df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    # At most one run per cell and a few per shard: small enough to broadcast by construction.
    runs = df.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(fill_shards(counts, shards, virtual_nodes))),
                "array<struct<cell: int, low: long, high: long, shard: int, slot: long>>",
            )
        )
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = df.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        cell.alias("cell"),
        key.alias("place"),
    )
    order = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("cell", "of")), (F.col("cell") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).cast("long").alias("slot")
    )


def balanced_shards(df: DataFrame) -> DataFrame:
    """Shards 0 to 7 with row counts at most one apart, as columns a shard writer needs."""
    return assign_shards(df).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
