"""Encoding and decoding give what the tokenizer itself gives, for prose and for odd characters."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bronzeline.llm.byte_pairs import decode_ids, encode_texts, merge_pairs, round_trip_digests, word_tokenizer
from bronzeline.workspace import read_table

ODD = [
    "", " \t\r\n", "it's IT'S 'S don't 'll'd's", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "x" * 30_000, "ab" * 3000,
    "İstanbul Σίσυφος ΟΔΟΣ. ß ẞ µ ª", "é é ́e ﬁ ｶﾞ 가각 中文字 ١٢٣ ½ 12345", "a b\x1cc\x85d e\x00f", "👩‍👩‍👧 naïve café!? 1.000,5",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _both(df):
    tokenizer = word_tokenizer()
    return decode_ids(encode_texts(df, tokenizer), tokenizer)


def test_leftmost_pair_of_the_lowest_rank_comes_first():
    a, b, c, ab, bc, aa = range(6)
    ranks, made = {(b, c): 0, (a, b): 1, (a, a): 2}, [bc, ab, aa]
    assert merge_pairs([a, b, c], ranks, made) == [a, bc]
    assert merge_pairs([a, b, a, b], ranks, made) == [ab, ab]
    assert merge_pairs([a, a, a], ranks, made) == [aa, a]
    assert merge_pairs([c], ranks, made) == [c] and merge_pairs([c, a], ranks, made) == [c, a]


def test_merges_agree_with_a_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        ranks, made = {}, []
        for new in range(3, 12):
            pair = rng.randrange(new), rng.randrange(new)
            if pair not in ranks:
                ranks[pair] = len(made)
                made.append(new)
        word = [rng.randrange(3) for _ in range(rng.randrange(1, 40))]
        plain = list(word)
        while pairs := [(ranks[p], i) for i, p in enumerate(zip(plain, plain[1:])) if p in ranks]:
            rank, i = min(pairs)
            plain[i : i + 2] = [made[rank]]
        assert merge_pairs(word, ranks, made) == plain


def test_same_as_the_tokenizer(spark, sf0001, library):
    rng = random.Random(1)
    pool = "aAbéÉßΣσςİı'sdtrevml.,!? \n\ţ́각ᄀ1２Ⅳ<|endoftext|>$🙂‍"
    made_up = ODD + ["".join(rng.choice(pool) for _ in range(40)) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    documents = read_table(spark, sf0001, "documents").select("doc_id", "text")
    for row in _both(rows.union(documents)).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["text"][:80]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_odd_rows_keep_their_columns(odd_rows, no_rows):
    rows = _both(odd_rows.withColumn("ids", F.lit("replaced")))
    assert rows.columns == [*odd_rows.columns, "ids", "decoded"]
    found = rows.orderBy("doc_id").collect()
    assert len(found) == odd_rows.count()
    assert [(r["ids"], r["decoded"]) for r in found if not (r["text"] or "").strip()] == [([], "")] * 3
    assert _both(no_rows).count() == 0 and round_trip_digests(no_rows).count() == 0


def test_digests(spark, odd_rows):
    from hashlib import sha256

    for row in round_trip_digests(odd_rows.where("doc_id = 3 or doc_id = 7")).collect():
        ids, decoded = ("", "") if row["doc_id"] == 3 else (None, None)
        if ids is not None:
            assert (row["n_tokens"], row["ids_sha256"]) == (0, sha256(b"").hexdigest())
        else:
            assert row["n_tokens"] > 3 and len(row["decoded_sha256"]) == 64
