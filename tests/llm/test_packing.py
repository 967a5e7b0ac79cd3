"""Packing as an exact round trip: the pieces of a document hold its token ids, each once."""

import os
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from bronzeline.llm.packing import MAX_SEGMENTS, pack_examples, packed_documents, word_tokens
from bronzeline.workspace import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(pieces: list, ids: dict[int, list[int]], most: int = 2048) -> None:
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_document.keys() == ids.keys()
    for doc_id, parts in by_document.items():
        at = 0
        for p in sorted(parts, key=lambda p: p["start"]):
            part = ids[doc_id][at : at + p["length"]]
            assert p["start"] == at and p["doc_tokens"] == len(ids[doc_id]) and p["length"] > 0
            assert p["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += p["length"]
        assert at == len(ids[doc_id])
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= most and len(parts) <= MAX_SEGMENTS


@pytest.mark.parametrize("table", ["sf0001", "sf001"])
def test_every_token_lies_in_one_piece(spark, request, table):
    docs = read_table(spark, request.getfixturevalue(table), "documents")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.select("doc_id", "text").collect()}
    pieces = packed_documents(docs, TOKENIZER).collect()
    _check(pieces, ids)
    used = defaultdict(int)
    for p in pieces:
        used[p["sequence_id"]] += p["length"]
    padded = sum(n if n & (n - 1) == 0 else 2048 for n in used.values())
    assert sum(used.values()) / padded > 0.99


@pytest.mark.parametrize("text", [
    "Don't stop, ever... (really)!", "ΟΔΟΣ Straße İstanbul étude", "a\tb\r\nc d e\x1cf", "x" * 5000, "１２ ½ ǅ 한국어 日本語 😀‍👩", "1,234.50 a.b,c. ,,, ...", "\x00 � ​",
])
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    with open(TOKENIZER, encoding="utf-8") as file:
        known = word_tokens(file.read())
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert known.ids(text) == struct.pack(f"<{len(expected)}I", *expected)


def test_instructions_keep_all_three_limits(spark):
    rows = [(i, f"answer {i} " * (i % 40), f"question {i} " * (i % 25)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").repartition(2)
    pieces = pack_examples(docs, TOKENIZER, tokens=256, segments=4, loss_tokens=100).collect()
    used = defaultdict(lambda: [0, 0, 0])
    for p in pieces:
        for k, n in enumerate((p["length"], 1, p["loss_tokens"])):
            used[p["sequence_id"]][k] += n
    assert all(t <= 256 and s <= 4 and l <= 100 for t, s, l in used.values())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole = {i: [*tokenizer.encode(q, add_special_tokens=False).ids, *tokenizer.encode(a, add_special_tokens=False).ids, 1] for i, a, q in rows}
    _check(pieces, whole, 256)


def test_odd_rows(odd_rows, no_rows):
    pieces = packed_documents(odd_rows, TOKENIZER)
    assert {r["doc_id"] for r in pieces.collect()} == {r["doc_id"] for r in odd_rows.collect()}
    assert pieces.where("doc_id in (3, 4, 5)").where("length = 1 and doc_tokens = 1").count() == 3
    assert packed_documents(no_rows, TOKENIZER).count() == 0
