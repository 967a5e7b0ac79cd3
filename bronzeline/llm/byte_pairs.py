"""Byte-pair encoding and decoding with a segment tree over the ranks of neighbouring pairs.

A word starts as its single bytes. A segment tree holds, for every two
neighbouring symbols, the rank of their merge and their place; its root is the
leftmost pair of the lowest rank. That pair becomes one symbol, which changes
the tree in three places, and so on until no pair can be merged. A word of n
bytes takes about ``n log n`` steps, so a text without a single blank is no
trouble.

The tokenizer file is of the kind that lowers case, drops white space and marks
the ends of words; its own rules prepare words outside Latin-1. Special tokens
are found in the text first. Words and stems seen before are kept, so most of a
text is looked up.

Every text is encoded whole, in the task that reads it: no shuffle, no group.
Null texts count as empty and have no ids; null ids decode to an empty text.
Repeated rows are encoded again. All other columns are kept; a column that is
called like the result is replaced.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words, and stems of words, whose ids a worker keeps; longer ones aren't kept.
KNOWN_WORDS, KNOWN_STEMS, KNOWN_LENGTH = 300_000, 500_000, 64
#: Texts encoded at a time.
PART_ROWS = 500

#: Children of a node of the tree; a short word's pairs all lie below the root.
_FANOUT = 16
_NONE = 1 << 62
_PLACES = 40
_PLACE = (1 << _PLACES) - 1
_SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals, until none can be merged.

    ``ranks`` gives the rank of each pair that can be merged, ``made`` the new symbol of each rank.
    """
    get = ranks.get
    leaves = [_NONE if (r := get(p)) is None else r << _PLACES | i for i, p in enumerate(zip(symbols, symbols[1:]))]
    top, steps = leaves, []  # the root's children, and each level with the one above it
    while len(top) > _FANOUT:
        above = [min(top[i : i + _FANOUT]) for i in range(0, len(top), _FANOUT)]
        steps.append((top, above))
        top = above
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while top and (best := min(top)) != _NONE:
        left = best & _PLACE
        gone = after[left]
        new = symbols[left] = made[best >> _PLACES]
        symbols[gone] = -1
        right = after[left] = after[gone]
        first = before[left]
        if gone < n - 1:
            leaves[gone] = _NONE
        if right < n:
            before[right] = left
            leaves[left] = _NONE if (r := get((new, symbols[right]))) is None else r << _PLACES | left
        else:
            leaves[left] = _NONE
        if left:
            leaves[first] = _NONE if (r := get((symbols[first], new))) is None else r << _PLACES | first
        if steps:
            for at in (left, min(gone, n - 2), max(first, 0)):
                for below, above in steps:
                    start = at & -_FANOUT
                    at //= _FANOUT
                    above[at] = min(below[start : start + _FANOUT])
    return [s for s in symbols if s >= 0]


class PairEncoder(dict):
    """Ids of words as 32-bit integers in a row, learnt as they are asked for, and the tokens behind the ids."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        file = json.loads(tokenizer_json)
        model = file["model"]
        self.word_end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.word_end or file["decoder"]:
            raise ValueError("the tokenizer must be a byte-pair model with marked word ends and no decoder")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.words_of = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [self.vocab[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.stems: dict[str, bytes] = {}
        # The words of a Latin-1 letter are the tokenizer's own byte characters for it.
        self.letters = {ord(c): "".join(w for w, _ in self.words_of(c)) for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        simple = _SIMPLE.fullmatch(word)
        if simple:
            letters, rest = simple.groups()
            low = letters.lower()
            ids = self._stem(low if low.isascii() else low.translate(self.letters)) if low else b""
            if rest:
                ids += self._stem(rest)
        else:
            ids = b"".join(self._stem(part) for part, _ in self.words_of(self.normalize(word)))
        if len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids

    def _stem(self, stem: str) -> bytes:
        """Ids of one word in the tokenizer's byte characters."""
        if (ids := self.stems.get(stem)) is None:
            symbols = [self.vocab[c] for c in stem[:-1]] + [self.vocab[stem[-1] + self.word_end]]
            ids = array("i", merge_pairs(symbols, self.ranks, self.made)).tobytes()
            if len(stem) <= KNOWN_LENGTH:
                if len(self.stems) >= KNOWN_STEMS:
                    self.stems.clear()
                self.stems[stem] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text. Neither words nor the rules for them reach across a blank."""
        at, ids = 0, []
        for special in self.specials.finditer(text):
            ids += map(self.__getitem__, text[at : special.start()].replace("\n", " ").split(" "))
            ids.append(array("i", [self.special[special[0]]]).tobytes())
            at = special.end()
        ids += map(self.__getitem__, text[at:].replace("\n", " ").split(" "))
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by blanks, as the tokenizer has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


_ENCODERS: dict[int, PairEncoder] = {}


def pair_encoder(tokenizer_json: str) -> PairEncoder:
    """This process's encoder for a tokenizer, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = PairEncoder(tokenizer_json)
    return _ENCODERS[key]


def word_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the one of this kind in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _with_column(df: DataFrame, name: str, kind: T.DataType, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with a column that ``make`` works out for some rows at a time."""
    kept = df.drop(name)
    names = [*kept.columns, name]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                own = [part.column(c) for c, field in enumerate(part.schema) if field.name != name]
                yield pa.RecordBatch.from_arrays([*own, make(part)], names=names)

    return df.mapInArrow(add, T.StructType([*kept.schema.fields, T.StructField(name, kind)]))


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column. ``tokenizer`` is the content of a tokenizer file."""

    def encoded(rows: pa.RecordBatch) -> pa.Array:
        encode = pair_encoder(tokenizer).encode
        found = [encode(t) if t else b"" for t in rows.column(rows.schema.get_field_index(text)).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return _with_column(df, ids, T.ArrayType(T.IntegerType()), encoded)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for."""

    def decoded(rows: pa.RecordBatch) -> pa.Array:
        decode, column = pair_encoder(tokenizer).decode, rows.column(rows.schema.get_field_index(ids))
        return pa.array([decode(i or []) for i in column.to_pylist()], pa.string())

    return _with_column(df, text, T.StringType(), decoded)


def round_trip_digests(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and hashes of its ids and of the text decoded from them."""
    tokenizer = word_tokenizer(tokenizer_path)
    both = decode_ids(encode_texts(df.select("doc_id", "text"), tokenizer).select("doc_id", "ids"), tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
