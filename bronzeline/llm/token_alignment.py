"""Alignment of two tokenizers over a corpus: which tokens of A cover the same bytes as which tokens of B.

Both tokenizers cut the same bytes, so their tokens' ends are two rising lists of
offsets. Merging these lists gives everything: an A and a B token overlap where
the merge passes both, and offsets that stand in both lists cut a text into
groups that can be swapped for each other.

The merge is a path through the grid of A ends and B ends. Diagonals cut it into
pieces of equal work, and a binary search on each diagonal finds where the path
crosses it. So all pieces are merged side by side, each from its own start, and
each emits its overlaps and counts its groups; the groups that reach across
pieces are stitched by running totals.

Scale: texts are read and encoded once; their ids are written with the linked id
pairs of each part of the corpus, which are summed up over all parts. A second
pass needs these sums for every link. The
``FREQUENT_PAIRS`` most frequent pairs, and the highest count of each B id, go to
all tasks: their number is bounded by parameter and vocabulary. Links of rarer
pairs get theirs by a join of pairs, exact like the others. Texts are never
shuffled.

Texts that are null or empty have no tokens, nor have those whose bytes either
tokenizer changes. Repeated rows count each on its own. Rows without an id are
treated like others. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.batches import text_parts
from bronzeline.llm.storage import stored

#: Linked pairs, the most frequent ones, whose counts every task holds.
FREQUENT_PAIRS = 1 << 18
#: Ends that a piece of the merge holds.
PIECE = 64
#: Stretches of text whose ids a worker keeps.
KNOWN_STRETCHES = 250_000

#: Cuts no token reaches across: before a blank that follows something else than white space.
_CUT = re.compile(r"(?<=\S)(?= )")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_B_BITS = 32


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level tokenizer file (A) and of a sentence-piece model that adds a blank in front (B)."""

    a: str
    b: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenizerFiles:
        """From ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return cls(a.read(), b.read())


@dataclass
class Encoded:
    """Some texts' ids of A and of B, text after text, and how many each text has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class TokenPair:
    """Both tokenizers, with the ids of stretches of text seen before."""

    def __init__(self, files: TokenizerFiles) -> None:
        import sentencepiece
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): i for token, i in json.loads(files.a)["model"]["vocab"].items()}
        self.encode_a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model_b = model = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        self.bytes_a = dict(zip(ranks.values(), ranks))
        self.bytes_b = {
            i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        }
        self.length_a, self.length_b = (
            np.array([len(known.get(i, b"")) for i in range(max(known) + 1)]) for known in (self.bytes_a, self.bytes_b)
        )
        # One string for each id inside a group and for each at a group's end.
        self.written = [f"{i}{end}" for n, ends in ((len(self.length_a), ",|"), (len(self.length_b), ",;")) for i in range(n) for end in ends]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}  # of each known stretch; its ids lie between two starts
        self.ids, self.starts = (array("i"), array("i")), (array("q", [0]), array("q", [0]))
        self.changed: set[str] = set()  # stretches whose bytes a tokenizer changes

    def _learn(self, stretches: list[str]) -> None:
        ids_b = self.model_b.encode([s[1:] for s in stretches], num_threads=1)
        blank = self.model_b.piece_to_id("▁")
        for stretch, b in zip(stretches, ids_b):
            a, b = self.encode_a(stretch), [blank] if stretch == " " else b
            whole = stretch.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                self.changed.add(stretch)
            for side, found in enumerate((a, b)):
                self.ids[side].extend(found)
                self.starts[side].append(len(self.ids[side]))
            self.place[stretch] = len(self.place)

    def encode(self, texts: list[str | None]) -> Encoded:
        """The ids of each text with a blank before it."""
        if len(self.place) > KNOWN_STRETCHES or len(self.ids[0]) > 10 * KNOWN_STRETCHES:
            self._forget()
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        self._learn(list({s for stretches in cut for s in stretches if s not in self.place}))
        if self.changed:
            cut = [s if self.changed.isdisjoint(s) else [] for s in cut]
        ends = np.cumsum([0, *map(len, cut)])
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        (a, n_a), (b, n_b) = (_gathered(np.frombuffer(ids, np.int32), np.frombuffer(starts, np.int64), places, ends)
                              for ids, starts in zip(self.ids, self.starts))
        return Encoded(a, b, n_a, n_b)


def _gathered(ids: np.ndarray, starts: np.ndarray, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the stretches at ``places``, and how many of them each text has."""
    start = starts[places]
    size = starts[places + 1] - start
    done = np.cumsum(np.append(0, size))
    return ids[np.arange(done[-1]) + np.repeat(start - done[:-1], size)], np.diff(done[ends])


_PAIRS: dict[int, TokenPair] = {}


def token_pair(files: TokenizerFiles) -> TokenPair:
    """This process's pair of tokenizers, kept from task to task."""
    key = zlib.crc32(files.b, zlib.crc32(files.a.encode()))
    if key not in _PAIRS:
        _PAIRS[key] = TokenPair(files)
    return _PAIRS[key]


def piece_starts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` the merge has passed at every ``piece``-th step; of equal ends, that of ``a`` comes first."""
    steps = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        passed = np.zeros(len(steps), bool)
        passed[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low, high = np.where(open_ & passed, middle + 1, low), np.where(open_ & ~passed, middle, high)
    return low, steps - low


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens, as places in ``a`` and in ``b``, then the group of each token of ``a`` and of ``b``.

    ``a`` and ``b`` are rising token ends over the same bytes.
    """
    if not len(a):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    total, last = len(a) + len(b), np.iinfo(np.int64).max
    i, j = piece_starts(a, b, piece)
    ends_a, ends_b = np.append(a, last), np.append(b, last)
    at_a, at_b, from_a, closes = (np.zeros((piece, len(i)), t) for t in (np.int64, np.int64, bool, bool))
    for step in range(piece):  # all pieces at once
        end_a, end_b = ends_a[i], ends_b[j]
        take = end_a <= end_b
        at_a[step], at_b[step], from_a[step] = i, j, take
        closes[step] = ~take & (ends_a[i - 1] == end_b)  # both end here
        i = np.minimum(i + take, len(a))
        j = np.minimum(j + ~take, len(b))
    group = np.cumsum(closes, axis=0) - closes  # within a piece
    whole = closes.sum(axis=0)
    group += np.cumsum(whole) - whole  # stitched to the pieces before it
    at_a, at_b, from_a, closes, group = (x.T.ravel()[:total] for x in (at_a, at_b, from_a, closes, group))
    return at_a[~closes], at_b[~closes], group[from_a], group[~from_a]


class Aligned(Encoded):
    """Encoded texts and how their tokens overlap."""

    def __init__(self, pair: TokenPair, of: Encoded) -> None:
        super().__init__(of.a.astype(np.int64), of.b.astype(np.int64), of.n_a, of.n_b)
        ends = np.cumsum(pair.length_a[self.a]), np.cumsum(pair.length_b[self.b])
        self.link_a, self.link_b, self.group_a, self.group_b = merge_ends(*ends)

    def linked_ids(self) -> np.ndarray:
        """The two ids of every link, as one number."""
        return self.a[self.link_a] << _B_BITS | self.b[self.link_b]

    def link_document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), self.n_a)[self.link_a]

    def groups_per_document(self) -> np.ndarray:
        ends = np.cumsum(self.n_a)
        done = np.append(self.group_a + 1, 0)[ends - 1]  # the last number is read only where no token came before
        return np.diff(np.where(ends, done, 0), prepend=0)

    def written_groups(self, pair: TokenPair) -> list[str]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        ids = np.concatenate([self.a * 2 + last(self.group_a), (len(pair.length_a) + self.b) * 2 + last(self.group_b)])
        order = np.argsort(np.concatenate([self.group_a * 2, self.group_b * 2 + 1]), kind="stable")
        pieces = list(map(pair.written.__getitem__, ids[order].tolist()))
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(pieces[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def _packed(ids: np.ndarray, n: np.ndarray, known: np.ndarray) -> pa.Array:
    """One value per text: its ids in a row, in as few bytes each as all ids of the tokenizer need."""
    kind = np.min_scalar_type(len(known))
    ends = np.cumsum(np.append(0, n * kind.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])


def _unpacked(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kind = np.min_scalar_type(len(known))
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), kind), np.fromiter(map(len, texts), np.int64, len(texts)) // kind.itemsize


def encoded_texts(df: DataFrame, files: TokenizerFiles) -> DataFrame:
    """``doc_id`` and the ids of each text; the first row of each part of the corpus holds the part's linked pairs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(files)
        for part in text_parts(batches):
            found = tokenizers.encode(part.column("text").to_pylist())
            pairs, times = np.unique(Aligned(tokenizers, found).linked_ids(), return_counts=True)
            ends = pa.array([0] + [len(pairs)] * part.num_rows, pa.int32())
            columns = [part.column("doc_id"), _packed(found.a, found.n_a, tokenizers.length_a), _packed(found.b, found.n_b, tokenizers.length_b)]
            columns += [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "a", "b", "pairs", "times"])

    schema = "doc_id long, a binary, b binary, pairs array<long>, times array<long>"
    return df.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def pair_counts(encoded: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: ``pair`` (A id, then B id in the lower 32 bits) and ``n``."""
    parts = encoded.where(F.size("pairs") > 0).select(F.inline(F.arrays_zip("pairs", "times")))
    return parts.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))


ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
    "rare array<struct<pair: long, times: long>>"
)


def token_groups(df: DataFrame, files: TokenizerFiles | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and its ``groups``, as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B."""
    files = files or TokenizerFiles.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(files)
        for part in text_parts(batches):
            groups = Aligned(tokenizers, tokenizers.encode(part.column("text").to_pylist())).written_groups(tokenizers)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(groups, pa.string())], names=["doc_id", "groups"])

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, "doc_id long, groups string")


def alignment_report(df: DataFrame, files: TokenizerFiles | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, and its groups as a hash.

    ``n_best`` counts the links whose pair of ids is the most frequent one of
    its B id, ``count_sum`` adds up all links' counts in the corpus.
    """
    files = files or TokenizerFiles.read()
    encoded = stored(encoded_texts(df, files), "encoded-texts")
    counts = stored(pair_counts(encoded), "linked-pairs")
    id_b = F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1))
    best = counts.groupBy(id_b.alias("b")).agg(F.max("n").alias("most"))  # at most one row per B id
    highest = {row["b"]: row["most"] for row in best.collect()}
    most = np.array([highest.get(b, 0) for b in range(max(highest, default=0) + 1)], np.int64)
    common = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    pairs, totals = common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(files)
        for part in text_parts(batches, "a"):
            (a, n_a), (b, n_b) = _unpacked(part.column("a"), tokenizers.length_a), _unpacked(part.column("b"), tokenizers.length_b)
            found = Aligned(tokenizers, Encoded(a, b, n_a, n_b))
            size, document = part.num_rows, found.link_document()
            codes, place = np.unique(found.linked_ids(), return_inverse=True)
            at = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
            known = pairs[at] == codes if len(pairs) else np.zeros(len(codes), bool)
            total = np.where(known, totals[at], 0) if len(pairs) else np.zeros(len(codes), np.int64)
            is_best = known & (total == most[codes & ((1 << _B_BITS) - 1)])
            sums = np.zeros(size, np.int64)
            np.add.at(sums, document, total[place])
            rare: list[list] = [[] for _ in range(size)]
            for link in np.flatnonzero(~known[place]).tolist():
                rare[document[link]].append({"pair": int(codes[place[link]]), "times": 1})
            numbers = [
                found.n_a, found.n_b, found.groups_per_document(), np.bincount(document, minlength=size),
                np.bincount(document[is_best[place]], minlength=size), sums,
            ]
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            columns = [part.column("doc_id"), *map(pa.array, numbers), pa.array(found.written_groups(tokenizers)), pa.array(rare, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    aligned = encoded.select("doc_id", "a", "b").mapInArrow(align, ALIGNED)
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(
        aligned.select("*", hashed.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).drop("groups"), "aligned"
    )
    rest = aligned.select("row", F.inline("rare")).groupBy("row", "pair").agg(F.sum("times").alias("times"))
    rest = rest.join(counts, "pair").withColumn("b", id_b).join(best, "b")
    rest = rest.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("times")).alias("more_sum"),
    )
    return aligned.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
