"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts longer than this are scored like all others, but no model learns from them.
FIT_CHARS = 20_000


def fit_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows, at most twice as many, for each value of ``by``, the same in every run.

    Rows are chosen by the hash of their ``doc_id``. ``by`` must have few
    values; rows where it is null are left out.
    """
    known = df.where(F.col(by).isNotNull())
    counts = known.groupBy(by).count().collect()
    if not counts:
        return df.limit(0)
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(by) == value, F.lit(min(1.0, rows / count))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return known.where(place < share).limit(2 * rows * len(counts))
