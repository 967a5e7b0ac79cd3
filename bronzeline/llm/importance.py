"""Importance resampling: draw the documents whose word n-grams look most like those of a target collection.

Every run of one to three words is a feature and falls into one of ``BUCKETS``
by its checksum. A bucket's gain says how much more frequent its features are in
the target than in all documents; a document's weight is the sum of the gains of
its features. Noise that only depends on the ``doc_id`` turns the highest scores
into a random draw by weight, the same in every run.

A batch of texts is joined with a separator between them and read by one regular
expression. The places of the words among the documents' offsets tell which
n-grams reach across two documents; these are left out. Checksums of n-grams are
put together from those of their words, for all words at once.

Scale: texts are read twice, once to count (each task sends one number per
bucket) and once to score. Only ids and numbers are shuffled, to rank them by
ranges. Nothing else than the bucket counts reaches the driver.

Null and empty texts have no features, weight 0 and no rank. Documents without
an id are scored like others, with an empty id. Repeated rows are drawn each on
its own. Other columns are ignored. Without documents there are no rows; without
a target all features count as equally rare in it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.batches import text_parts
from bronzeline.llm.storage import stored
from bronzeline.operators.lineage import number_rows

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
SCORES = "doc_id long, n_words long, n_features long, weight long, score long"


def _zero_byte_steps() -> np.ndarray:
    """What 1, 2, 4, ... further zero bytes do to a CRC-32, as tables for each of its four bytes."""
    bit = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bit = (bit >> np.uint32(1)) ^ np.where(bit & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    steps = []
    for _ in range(32):
        table = np.zeros((4, 256), np.uint32)
        for b in range(32):
            table[b // 8, (np.arange(256) >> (b % 8)) & 1 == 1] ^= bit[b]
        steps.append(table)
        bit = _through(table, bit)
    return np.array(steps)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    byte = np.uint32(255)
    return (
        table[0][crc & byte] ^ table[1][crc >> np.uint32(8) & byte]
        ^ table[2][crc >> np.uint32(16) & byte] ^ table[3][crc >> np.uint32(24)]
    )


_STEPS = _zero_byte_steps()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from the checksum of each and the ``length`` of the second."""
    crc = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> k & 1)
        crc[at] = _through(_STEPS[k], crc[at])
    return crc ^ second


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; then the bucket of every feature in the texts, and the number of its text."""
    joined = SEPARATOR.join(texts).lower()  # of bytes, so only A to Z change
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    starts, crcs, spaced, lengths = [], [], [], []
    for found in WORD.finditer(joined):
        word = found[0]
        starts.append(found.start())
        crcs.append(zlib.crc32(word))
        spaced.append(zlib.crc32(b" " + word))
        lengths.append(len(word) + 1)
    document = np.searchsorted(offsets, np.array(starts, np.int64), side="right") - 1
    crc, spaced, lengths = np.array(crcs, np.uint32), np.array(spaced, np.uint32), np.array(lengths, np.int64)
    run, buckets, owners = crc, [crc % BUCKETS], [document]
    for more in range(1, LONGEST_RUN):
        run = joined_crc(run[:-1], spaced[more:], lengths[more:])
        within = document[:-more] == document[more:]
        buckets.append(run[within] % BUCKETS)
        owners.append(document[more:][within])
    return np.bincount(document, minlength=len(texts)), np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for part in text_parts(batches):
        counts += np.bincount(features(_texts(part))[1], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])


def bucket_counts(df: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    rows = df.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise of a document, in thousandths."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(df: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    gains = bucket_gains(bucket_counts(df), bucket_counts(target))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            words, buckets, owners = features(_texts(part))
            weight = np.zeros(len(words), np.int64)
            np.add.at(weight, owners, gains[buckets])
            ids = part.column("doc_id")
            scores = weight + np.fromiter(map(noise, ids.to_pylist()), np.int64, len(words))
            columns = [words, np.bincount(owners, minlength=len(words)), weight, scores]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=[c.split()[0] for c in SCORES.split(", ")])

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)


def resample(df: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight`` and ``score``, and the ``rank`` of those drawn.

    Drawn are the highest scores among the documents of at least
    ``least_words`` words, ``percent`` of their number; of equal scores the
    smaller ``doc_id`` comes first.
    """
    scores = stored(importance_scores(df, target), "importance")
    short = F.col("n_words") < least_words
    drawn = scores.where(~short).count() * percent // 100
    placed = number_rows(scores, [short, -F.col("score"), F.col("doc_id").isNull(), F.col("doc_id")], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
