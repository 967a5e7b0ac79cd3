"""Following links between rows of a table in a number of rounds that grows with the logarithm of the longest way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.workspace import scratch_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every row that a start leads to: ``start``, ``place`` (0 for the start itself) and ``node``.

    ``starts`` has the distinct column ``start``; ``links`` has ``node`` and the
    one ``target`` that it leads to. A way ends at a node without a link, or
    before the first node that it has passed already. Every round doubles the
    distance that links span and the length of the known ways, so a way of
    hundreds of links takes some ten joins.
    """
    ways = _stored(starts.select("start", F.lit(0).cast("long").alias("place"), F.col("start").alias("node")), "ways")
    links = _stored(links.select("node", "target").where("target is not null"), "links")
    span = 1
    while True:
        further = ways.join(links, "node").select("start", (F.col("place") + span).alias("place"), F.col("target").alias("node"))
        longer = _stored(ways.unionByName(further).groupBy("start", "node").agg(F.min("place").alias("place")), "ways")
        grown = longer.where(F.col("place") >= span).limit(1).count() > 0
        ways = longer
        if not grown:
            return ways.select("start", "place", "node")
        after = links.select(F.col("node").alias("target"), F.col("target").alias("next"))
        links = _stored(links.join(after, "target").select("node", F.col("next").alias("target")), "links")
        span *= 2
