"""Vector bin packing of examples into training sequences of fixed length.

An example uses up three limits of a sequence at once: tokens, segments, and
tokens that bear loss. The dot-product heuristic fills one sequence after the
other: of the waiting examples that fit in every respect, it takes the one
whose needs agree best with the room that is left (the largest dot product of
the two vectors, each in shares of the limits).

Examples without a prompt are plain text and may be cut: what is longer than a
sequence fills whole ones, and when nothing waiting fits, the longest example
is cut to fill the gap. Instructions (rows with a prompt, whose tokens bear no
loss) are cut only when longer than a sequence.

Scale: every task packs the rows of its own partition and holds at most
``WAITING`` examples besides one Arrow batch, so there is no shuffle, no group
and no skew. The last sequence of a partition is cut into powers of two, which
need no padding. A retried task gives the same sequences for the same rows.

Null and empty texts are examples of the end token alone. Repeated rows are
examples of their own. Other columns are ignored.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
MAX_SEGMENTS = 256
MAX_LOSS_TOKENS = 2048
END_TOKEN = 1
#: Examples a task holds back to choose from.
WAITING = 2048
#: A gap of fewer tokens is left as padding.
LEAST_PIECE = 8
#: Words, and words without case and punctuation, whose tokens a worker keeps.
KNOWN_WORDS, KNOWN_STEMS = 300_000, 700_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
)


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, learnt as they are asked for.

    The tokenizer lowers case, drops white space and never joins words across
    it, nor letters with the full stop or comma after them. So a text's ids are
    those of its words in a row, and most words share the ids of their stem:
    the letters alone, in lower case. Stems go through the byte-pair merges
    directly, which is several times faster than the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.stems: dict[str, bytes] = {}
        self.merges = tiktoken.Encoding(
            "stems", pat_str=r"\S+", mergeable_ranks=_merge_ranks(self.tokenizer), special_tokens={}
        )

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        stem = word.rstrip(".,")
        low = stem.lower()
        if low.isalpha() and low.isascii() | ("Σ" not in stem and unicodedata.is_normalized("NFC", low)):
            ids = self._stem(low)
            if len(stem) < len(word):
                ids += self._whole(word[len(stem) :])
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def _stem(self, stem: str) -> bytes:
        if (ids := self.stems.get(stem)) is None:
            if len(self.stems) >= KNOWN_STEMS:
                self.stems.clear()
            ids = self.stems[stem] = _packed(self.merges._encode_single_piece(stem.encode() + WORD_END))
        return ids

    def _whole(self, word: str) -> bytes:
        if len(word) > 8:
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if (ids := self.stems.get(word)) is None:
            ids = self.stems[word] = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


#: Stands for the end of a word in the merges; no UTF-8 text holds this byte.
WORD_END = b"\xff"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _merge_ranks(tokenizer) -> dict[bytes, int]:
    """The vocabulary as bytes with their ids, which rise in the order of the merges."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        stem = token.removesuffix("</w>")
        ranks[bytes(byte[c] for c in stem) + WORD_END * (stem != token)] = number
    return ranks


_TOKENS: dict[int, WordTokens] = {}


def word_tokens(tokenizer_json: str) -> WordTokens:
    """This process's word tokens, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _TOKENS:
        _TOKENS[key] = WordTokens(tokenizer_json)
    return _TOKENS[key]


@dataclass
class Example:
    """A part of a document that waits for its place: ``ids`` from token ``start`` on."""

    doc_id: int | None
    ids: bytes
    start: int
    doc_tokens: int
    prompt: int  # leading tokens of the document that bear no loss

    def __len__(self) -> int:
        return len(self.ids) // 4

    def loss(self, tokens: int | None = None) -> int:
        end = self.start + (len(self) if tokens is None else tokens)
        return max(0, end - max(self.start, self.prompt))

    def cut(self, tokens: int) -> tuple[Example, Example]:
        head = Example(self.doc_id, self.ids[: 4 * tokens], self.start, self.doc_tokens, self.prompt)
        return head, Example(self.doc_id, self.ids[4 * tokens :], self.start + tokens, self.doc_tokens, self.prompt)


class Packer:
    """Packs examples as they come; ``add`` and ``finish`` return finished sequences."""

    def __init__(self, tokens: int = SEQUENCE_TOKENS, segments: int = MAX_SEGMENTS, loss: int = MAX_LOSS_TOKENS) -> None:
        self.limits = np.array([tokens, segments, loss], float)
        self.waiting: list[Example] = []

    def add(self, example: Example) -> list[list[Example]]:
        size, done = int(min(self.limits[0], self.limits[2])), []
        while len(example) > size or (len(example) == size and not example.prompt):
            head, example = example.cut(size)
            done.append([head])
            if not len(example):
                return done
        self.waiting.append(example)
        return done + (self._pack(WAITING // 2) if len(self.waiting) >= WAITING else [])

    def finish(self) -> list[list[Example]]:
        """Place all that still waits; the last sequence is cut into powers of two."""
        done = self._pack(0)
        if done and not any(e.prompt for e in done[-1]):
            last, rest = done.pop(), []
            total = sum(map(len, last))
            for bit in range(total.bit_length() - 1, -1, -1):
                room, part = total & (1 << bit), []
                while room:
                    piece = last.pop(0)
                    if len(piece) > room:
                        piece, tail = piece.cut(room)
                        last.insert(0, tail)
                    part.append(piece)
                    room -= len(piece)
                rest += [part] * bool(part)
            done += rest
        return done

    def _pack(self, leave: int) -> list[list[Example]]:
        needs = np.array([[len(e), 1, e.loss()] for e in self.waiting], float).reshape(-1, 3)
        free, done = np.ones(len(needs), bool), []
        count = len(needs)
        while count > leave:
            room, sequence = self.limits.copy(), []
            while count:
                fits = free & (needs <= room).all(axis=1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, needs @ (room / self.limits**2), -1.0)))
                    sequence.append(self.waiting[best])
                    room -= needs[best]
                    free[best] = False
                    count -= 1
                    continue
                gap = int(min(room[0], room[2]))
                if gap >= LEAST_PIECE and room[1] >= 1:
                    longest = int(np.argmax(np.where(free & (needs[:, 0] == needs[:, 2]), needs[:, 0], -1.0)))
                    if free[longest] and not self.waiting[longest].prompt and len(self.waiting[longest]) > gap:
                        head, tail = self.waiting[longest].cut(gap)
                        sequence.append(head)
                        self.waiting[longest] = tail
                        needs[longest] = len(tail), 1, tail.loss()
                break
            done.append(sequence)
        self.waiting = [e for e, still in zip(self.waiting, free) if still]
        return done


def pack_examples(
    df: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, segments: int = MAX_SEGMENTS,
    loss_tokens: int = MAX_LOSS_TOKENS,
) -> DataFrame:
    """One row per piece: where it comes from in its document and where it lies in which sequence.

    ``df`` has ``doc_id``, ``text`` and, for instructions, ``prompt``.
    ``tokenizer_path`` is a tokenizer file that drops white space; it is read here and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = struct.pack("<I", END_TOKEN)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        known, packer = word_tokens(tokenizer_json), Packer(tokens, segments, loss_tokens)
        number = TaskContext.get().partitionId() << 40

        def placed(sequences: list[list[Example]]) -> list[tuple]:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for e in sequence:
                    rows.append((e.doc_id, e.start, len(e), zlib.crc32(e.ids), e.doc_tokens, number, offset, e.loss()))
                    offset += len(e)
                number += 1
            return rows

        columns = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, prompt, text in zip(batch["doc_id"].astype(object), batch["prompt"], batch["text"]):
                prompt = known.ids(prompt)
                ids = prompt + known.ids(text) + end
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                rows += placed(packer.add(Example(doc_id, ids, 0, len(ids) // 4, len(prompt) // 4)))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        yield pd.DataFrame(placed(packer.finish()), columns=columns).astype({"doc_id": "Int64"})

    prompt = F.coalesce(F.col("prompt"), F.lit("")) if "prompt" in df.columns else F.lit("")
    rows = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), prompt.alias("prompt"))
    return rows.mapInPandas(pack, PIECES)


def packed_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Plain documents packed into sequences of ``SEQUENCE_TOKENS`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_examples(df.select("doc_id", "text"), path)
