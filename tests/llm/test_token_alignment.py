"""Token alignment against a plain comparison of every token's bytes, with the tokenizers reading whole texts."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bronzeline.llm.token_alignment import alignment_report, merge_ends, piece_starts, token_groups
from bronzeline.workspace import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    "a  b\n c \n  d\t", " lead", "end ", "  ", "▁ is changed", "<unk> <s>", "<|endoftext|> x", "a\x1c \x85 b　c", "é ́e 中文字 👩‍👩‍👧",
    "x" * 5000, "1,000.50 it's", "\x00 nul", "a  b", "word" + " " * 40 + "far",
]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    names = {i: bytes(byte[c] for c in t) for t, i in a.get_vocab(with_added_tokens=False).items()}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    return a, names, b


def _tokens(text, tokenizers):
    a, names, b = tokenizers
    if not text:
        return [], []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    tokens = [(i, names[i]) for i in ids_a], [(i, of_b(i)) for i in ids_b]
    whole = (" " + text).encode()
    return tokens if all(b"".join(t for _, t in side) == whole for side in tokens) else ([], [])


def _spans(tokens):
    at, spans = 0, []
    for i, token in tokens:
        spans.append((i, at, at + len(token)))
        at += len(token)
    return spans


def _plain(rows, tokenizers):
    found, total = [], Counter()
    for doc_id, text in rows:
        a, b = map(_spans, _tokens(text, tokenizers))
        links, first = [], 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, low, high: ",".join(str(i) for i, start, end in side if low <= start and end <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts)) if len(cuts) < 3000 else None
        total.update(links)
        found.append((doc_id, len(a), len(b), len(cuts), links, groups))
    best = defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    return [
        (doc_id, n_a, n_b, n_groups, len(links), sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links), groups)
        for doc_id, n_a, n_b, n_groups, links, groups in found
    ]


def _same(df, expected, **more):
    report = sorted((tuple(r) for r in alignment_report(df, **more).collect()), key=str)
    for row, plain in zip(report, sorted(expected, key=str), strict=True):
        assert row[:7] == plain[:7]
        if plain[7] is not None:
            assert row[7] == (plain[7] and sha256(plain[7].encode()).hexdigest())


@pytest.mark.parametrize("piece", [1, 2, 3, 64])
def test_pieces_merge_like_one(piece):
    rng = random.Random(piece)
    for _ in range(100):
        last = rng.randrange(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, last + 1), rng.randrange(last)), last})) for _ in range(2))
        in_order = sorted([(e, 0) for e in a] + [(e, 1) for e in b])
        starts = piece_starts(a, b, piece)
        assert [(i, j) for i, j in zip(*starts)] == [
            (sum(side == 0 for _, side in in_order[:k]), sum(side == 1 for _, side in in_order[:k])) for k in range(0, len(in_order), piece)
        ]
        link_a, link_b, group_a, group_b = merge_ends(a, b, piece)
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        links = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        assert list(zip(link_a.tolist(), link_b.tolist())) == links
        both = set(a) & set(b)
        assert group_a.tolist() == [sum(c < e for c in both) for e in a] and group_b.tolist() == [sum(c < e for c in both) for e in b]


@pytest.mark.parametrize("frequent", [1 << 18, 300, 0])
def test_same_as_comparing_bytes(spark, sf0001, tokenizers, frequent):
    rng = random.Random(3)
    pool = ["a", "the", " ", "  ", "\n", "é", "中", "▁", "12", "'s", ".", "\t", "Word", "　", "\x1c", "🙂"]
    odd = ODD + ["".join(rng.choice(pool) for _ in range(20)) for _ in range(300)]
    made_up = spark.createDataFrame([(10_000 + n, text) for n, text in enumerate(odd)], "doc_id long, text string")
    df = read_table(spark, sf0001, "documents").select("doc_id", "text").union(made_up)
    _same(df, _plain([tuple(r) for r in df.collect()], tokenizers), frequent=frequent)


def test_odd_rows(odd_rows, no_rows, tokenizers):
    _same(odd_rows, _plain([tuple(r) for r in odd_rows.select("doc_id", "text").collect()], tokenizers))
    assert alignment_report(no_rows).count() == 0


def test_groups_hold_every_id_once(odd_rows, tokenizers):
    for doc_id, groups in token_groups(odd_rows.where("doc_id = 2 or doc_id = 3")).collect():
        text = odd_rows.where(f"doc_id = {doc_id}").first()["text"]
        a, b = _tokens(text, tokenizers)
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        assert [int(i) for x, _ in sides for i in x.split(",")] == [i for i, _ in a]
        assert [int(i) for _, x in sides for i in x.split(",")] == [i for i, _ in b]
