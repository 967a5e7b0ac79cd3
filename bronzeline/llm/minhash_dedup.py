"""Near-duplicate texts by BagMinHash signatures, banding and a check of the multiset overlap.

A text is the multiset of its five-word shingles, and two texts are similar
when the multisets' weighted Jaccard similarity is at least ``THRESHOLD``.

*Signature.* Every shingle owns Poisson processes over the weight axis, cut
into ranges [0,1), [1,2), [2,4), ...; a text sees the points below its own
count of the shingle. Each point falls into one of ``SIGNATURE`` slots, and a
slot keeps its earliest point, so two texts agree in a slot with a probability
equal to their weighted Jaccard similarity. Points are made in order of time
and only until every slot is filled, which takes about ``m log m`` points
however long the text is.

*Banding.* Texts that agree in all ``ROWS`` slots of a band are candidates. A
pair at the threshold misses all ``BANDS`` bands once in about 60,000.

*Checking.* First every candidate is compared with the leader of its bucket, the
text that shares most buckets with most others, and linked texts are merged.
A text that isn't linked to its leader differs from it so much that any text
similar to it shares a certain number of its differences: shingles added to the
leader's or missing from them. So two texts of one leader in different classes
are compared only if they share one of their rarest differences, early enough
for that number to follow. Edited copies of one text rarely agree in those, so
a large group yields few such pairs, and no link between different classes is
lost. A sketch of four bits for each slot and the texts' lengths rule out most
pairs before their words are read.

Equal texts are one node of the graph from the start. Each text is known by its
64-bit hash. Texts without words link with nothing, not even with each other;
texts of one to four words are one shingle. Rows without an id get the class of
their text; a class without any id has none. An id may stand on several rows.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.components import connected_components
from bronzeline.llm.storage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 28, 5
SIGNATURE = BANDS * ROWS
#: Slots in which the sketches of a pair may differ: five deviations more than a pair at the threshold does.
MOST_DIFFERENT = 50
#: Words whose hashes a task keeps.
KNOWN_WORDS = 300_000

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordHashes(dict):
    """64-bit hash of each word, the same in every process."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES = WordHashes()


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, as sorted 64-bit hashes, and how often each occurs."""
    words = (text or "").split()
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(h))
    if not size:
        return h, h.astype(np.int64)
    n = len(h) - size + 1
    rolled = np.full(n, size, np.uint64)
    for k in range(size):
        rolled = rolled * _U(0x9E3779B97F4A7C15) + h[k : k + n]
    return np.unique(mixed(rolled), return_counts=True)


def signature(keys: np.ndarray, counts: np.ndarray, slots: int = SIGNATURE) -> np.ndarray:
    """The earliest point in every slot, as 64-bit names of the points; ``keys`` must not be empty."""
    low, owner, name = [np.zeros(len(keys))], [counts], [keys]
    edge = 1
    while (over := counts > edge).any():  # ranges [1,2), [2,4), ... for repeated shingles
        low.append(np.full(int(over.sum()), float(edge)))
        owner.append(counts[over])
        name.append(mixed(keys[over] + _U(edge)))
        edge *= 2
    low, owner, name = np.concatenate(low), np.concatenate(owner), np.concatenate(name)
    width = np.maximum(low, 1.0)
    until = slots * (np.log(slots) + 4) / counts.sum()
    while True:
        found = np.zeros(slots, np.uint64)
        filled = np.zeros(slots, bool)
        times, places, points = [], [], []
        w, lo, own, base, t, made = width, low, owner, name, np.zeros(len(name)), 0
        while len(base):
            some = min(int(1.3 * until * w.sum() / len(w)) + 1, 64)  # points of each process at a time
            step = np.arange(made + 1, made + some + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)
            point = mixed(base[:, None] + step)
            gaps = -np.log1p((point >> _U(11)).astype(np.float64) * -(2.0**-53)) / w[:, None]
            time = t[:, None] + np.cumsum(gaps, axis=1)
            row, column = np.nonzero(time < until)
            point, early = point[row, column], time[row, column]
            where = mixed(point ^ _U(0xD6E8FEB86659FD93))
            seen = lo[row] + (where >> _U(40)).astype(np.float64) * 2.0**-24 * w[row] < own[row]
            times.append(early[seen])
            places.append((where[seen] & _U(0xFFFFFFFF)) % _U(slots))
            points.append(point[seen])
            t, made = time[:, -1], made + some
            live = t < until
            w, lo, own, base, t = w[live], lo[live], own[live], base[live], t[live]
        latest_first = np.argsort(-np.concatenate(times), kind="stable")
        place = np.concatenate(places).astype(np.int64)[latest_first]
        found[place] = np.concatenate(points)[latest_first]
        filled[place] = True
        if filled.all():
            return found
        until *= 2


def band_keys(slots: np.ndarray) -> list[int]:
    """One 64-bit key per band of a signature."""
    rows = slots.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key * _U(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64).tolist()


def sketch(slots: np.ndarray) -> list[int]:
    """Four bits of each slot, sixteen slots to a number."""
    bits = np.zeros(-(-len(slots) // 16) * 16, np.uint64)
    bits[: len(slots)] = slots & _U(15)
    return np.bitwise_or.reduce(bits.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * _U(4)), axis=1).view(np.int64).tolist()


def _may_be_similar(a: str, b: str) -> Column:
    """Whether the lengths and sketches of two sides allow a similarity of ``THRESHOLD``."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    different = F.lit(0)
    for k in range(-(-SIGNATURE // 16)):
        x = F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different = different + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * THRESHOLD) & (different <= MOST_DIFFERENT)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / max(int(a[1].sum() + b[1].sum()) - common, 1)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            keys, counts = shingles(text)
            slots = signature(keys, counts) if len(keys) else None
            rows.append((None, None, 0) if slots is None else (band_keys(slots), sketch(slots), int(counts.sum())))
        out = pd.DataFrame(rows, columns=["bands", "sketch", "size"])
        yield pd.concat([batch[["node", "doc_id"]], out], axis=1)


def _told_apart(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A multiset as a sorted set: a shingle that occurs n times becomes n different ones."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mixed(np.repeat(keys, counts) + _U(0x9E3779B97F4A7C15) * nth.astype(np.uint64)))


#: Texts of n and m shingles are similar when they differ in at most this share of n + m.
_MOST_APART = (1 - THRESHOLD) / (1 + THRESHOLD)


def differences(text: tuple[np.ndarray, np.ndarray], leader: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """Shingles in which a text differs from its leader, and how many of them any similar text shares at least.

    That number holds for pairs of which at most one text is similar to the leader.
    """
    own, known = _told_apart(*text), _told_apart(*leader)
    found, n, m = np.setxor1d(own, known, assume_unique=True), len(own), len(known)
    if len(found) <= _MOST_APART * (n + m) + 1e-6:  # similar to the leader, so a partner that matters is not
        shared = (len(found) + _MOST_APART * (m - n)) / 2
    else:
        nearest = min(max(m, THRESHOLD * n), n / THRESHOLD)  # the partner's length that asks for the fewest
        shared = max((len(found) - _MOST_APART * (n + nearest)) / 2, len(found) - _MOST_APART * (n + n / THRESHOLD))
    return found.view(np.int64), max(int(np.ceil(shared - 1e-6)), 1)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, known = None, None  # rows come sorted by one side of the join, so its shingles are often at hand
    for batch in batches:
        rows = []
        for a, b, crowded, text_a, text_b in batch[["a", "b", "crowded", "text_a", "text_b"]].itertuples(index=False, name=None):
            if b != last:
                last, known = b, shingles(text_b)
            own = shingles(text_a)
            differing, shared = differences(own, known) if crowded else (None, 0)
            rows.append((a, b, overlap(own, known) >= THRESHOLD, int(own[1].sum()), differing, shared))
        yield pd.DataFrame(rows, columns=["a", "b", "linked", "size", "differing", "shared"])


def _compared(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with ``linked``.

    ``crowded`` ones are all there, with the ``size`` of ``a``, the shingles
    ``differing`` from its leader ``b``, and how many of them are ``shared`` at least.
    """
    known = nodes.select("node", "sketch", "size")
    likely = pairs.join(known.alias("x"), F.col("a") == F.col("x.node")).join(known.alias("y"), F.col("b") == F.col("y.node"))
    likely = stored(likely.where(F.col("crowded") | _may_be_similar("x", "y")).select("a", "b", "crowded"), "candidates")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    schema = "a long, b long, linked boolean, size long, differing array<long>, shared long"
    return stored(likely.join(left, "a").join(right, "b").mapInPandas(_compare, schema), "compared")


def _pairs_apart(compared: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of texts under one leader, in different classes, that share a difference rare enough to be similar."""
    of = lambda c: classes.select(F.col("node").alias(c), F.col("component").alias(f"class_{c}"))
    led = compared.where("differing is not null").join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", "size", "differing", "shared", F.coalesce("class_a", "a").alias("class"), F.coalesce("class_b", "b").alias("main")
    )
    led = stored(led.withColumn("apart", F.col("class") != F.col("main")), "led")
    split = led.where("apart").select("b").distinct()
    led = led.join(split, "b", "left_semi").withColumn("many", F.size("differing"))
    each = led.select("a", "b", "size", "many", "shared", "class", "apart", F.explode("differing").alias("difference"))
    common = each.groupBy("b", "difference").agg(
        F.count(F.lit(1)).alias("n"), (F.max("apart") & (F.min("class") != F.max("class"))).alias("open")
    ).where("n > 1")
    # Differences of one text alone come first and pair with nothing; the others follow by rising number of texts.
    ranked = each.join(common, ["b", "difference"]).groupBy("a", "b", "size", "many", "shared", "class", "apart").agg(
        F.sort_array(F.collect_list(F.struct("n", "difference", "open"))).alias("ranked")
    )
    placed = ranked.select("*", F.posexplode("ranked").alias("nth", "of")).select(
        "a", "b", "size", "many", "shared", "class", "apart", "of.difference", "of.open",
        (F.col("many") - F.size("ranked") + F.col("nth")).alias("place"),
    )
    early = stored(placed.where("open and place + shared <= many").drop("open"), "rare-differences")
    x, y = early.where("apart").alias("x"), early.alias("y")
    needed = (F.col("x.many") + F.col("y.many") - (F.col("x.size") + F.col("y.size")) * _MOST_APART) / 2 - 1e-6
    return x.join(
        y,
        (F.col("x.b") == F.col("y.b")) & (F.col("x.difference") == F.col("y.difference")) & (F.col("x.class") != F.col("y.class"))
        & (~F.col("y.apart") | (F.col("x.a") < F.col("y.a")))
        & (F.col("x.place") + needed <= F.col("x.many")) & (F.col("y.place") + needed <= F.col("y.many")),
    ).select(F.col("x.a").alias("a"), F.col("y.a").alias("b"), F.lit(False).alias("crowded")).distinct()


def _classified(df: DataFrame) -> DataFrame:
    """One row per document: ``node`` (hash of its text), ``doc_id``, ``has_words`` and ``class``, null without words."""
    rows = df.select(F.xxhash64("text").alias("node"), "doc_id", "text")
    signed = rows.mapInPandas(_sign, "node long, doc_id long, bands array<long>, sketch array<long>, size long")
    signed = stored(signed, "signatures")
    nodes = signed.where("bands is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("bands", "sketch", "size")]
    )
    nodes = stored(nodes, "distinct-texts")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    filled = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(filled, "bucket"), "buckets")
    # The most central text of a group meets most others in most buckets.
    fame = shared.groupBy("node").agg(F.sum("n").alias("fame"))
    leaders = shared.join(fame, "node").groupBy("bucket").agg(F.max(F.struct("fame", "node")).alias("best"))
    led = shared.join(leaders.select("bucket", F.col("best.node").alias("leader")), "bucket").where("node != leader")
    pairs = led.groupBy(F.col("node").alias("a"), F.col("leader").alias("b")).agg(F.max(F.col("n") > 2).alias("crowded"))

    # Texts are read from one of their rows each, so most copies fall away before the shuffle.
    owners = nodes.join(shared.select("node").distinct(), "node", "left_semi").select(F.col("node").alias("of"), "first")
    own = (F.col("node") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    texts = stored(rows.join(owners, own, "left_semi").select("node", "text").dropDuplicates(["node"]), "candidate-texts")

    compared = _compared(pairs, nodes, texts)
    links = compared.where("linked").select("a", "b")
    more = _compared(_pairs_apart(compared, connected_components(links)), nodes, texts)
    classes = connected_components(links.union(more.where("linked").select("a", "b")))

    named = signed.select("node", "doc_id", F.col("bands").isNotNull().alias("has_words")).join(classes, "node", "left")
    return named.select("node", "doc_id", "has_words", F.when(F.col("has_words"), F.coalesce("component", "node")).alias("class"))


def near_duplicate_classes(df: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id of its class), ``class_size``, ``kept``."""
    named = _classified(df)
    sizes = named.where("has_words").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(sizes, "class", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept"),
    )


def drop_near_duplicates(df: DataFrame) -> DataFrame:
    """One row of ``df`` for each class, that of the smallest id, and all rows without words."""
    named = stored(_classified(df), "classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    best = named.where("has_words").groupBy("class").agg(F.min(order).alias("best")).select("best.node", "best.doc_id")
    others = named.where(~F.col("has_words")).select("node", "doc_id").distinct()
    chosen = best.withColumn("words", F.lit(True)).union(others.withColumn("words", F.lit(False)))
    chosen = chosen.select(F.col("node").alias("__of"), F.col("doc_id").alias("__id"), F.col("words").alias("__words"))
    rows = df.withColumn("__node", F.xxhash64("text")).join(
        chosen, (F.col("__node") == F.col("__of")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    )
    # Only a row that occurs more than once under one id can be left over.
    unique = rows.where("__words").dropDuplicates(["__node"])
    return unique.union(rows.where("not __words")).select(*[F.col(f"`{c}`") for c in df.columns])
