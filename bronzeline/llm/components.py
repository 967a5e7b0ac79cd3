"""Connected components of a graph given as a table of edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the edges ``a``, ``b`` (both long, not null).

    In each round every node moves to the first of its neighbours and itself, in
    an order that is new each round, and edges inside a merged node vanish. The
    number of rounds grows with the logarithm of the graph. ``component`` is one
    of the component's nodes. A hub costs one row per task in the aggregation;
    adaptive execution splits it in the joins.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    labels, round_no = None, 0
    while labels is None or not edges.isEmpty():
        order = lambda c: F.col(c) if round_no == 0 else F.xxhash64(F.col(c), F.lit(round_no))
        both = edges.union(edges.select("b", "a")).select("a", "b", order("a").alias("pa"), order("b").alias("pb"))
        moves = both.groupBy("a").agg(F.min(F.struct("pb", "b")).alias("first"), F.min("pa").alias("own"))
        moves = stored(
            moves.select(
                F.col("a").alias("node"), F.when(F.col("first.pb") < F.col("own"), F.col("first.b")).otherwise(F.col("a")).alias("to")
            ),
            "moves",
        )
        left = moves.select(F.col("node").alias("a"), F.col("to").alias("ta"))
        right = moves.select(F.col("node").alias("b"), F.col("to").alias("tb"))
        edges = stored(
            edges.join(left, "a").join(right, "b").where("ta != tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct(),
            "edges",
        )
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        round_no += 1
    return labels
