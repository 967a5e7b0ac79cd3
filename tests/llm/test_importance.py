"""Importance resampling against a plain count of every n-gram."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from bronzeline.llm.importance import features, joined_crc, resample
from bronzeline.workspace import read_table


def _features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _plain(documents, benchmark, percent=5):
    found = [(doc_id, *_features(text)) for doc_id, text in documents]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in benchmark for b in _features(text)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, n_words, f in found:
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(f), weight, score, None, n_words])
    drawable = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(drawable[: len(drawable) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_checksums_of_joined_strings():
    pairs = [(b"", b"a"), (b"the", b" cat"), ("é".encode(), b" " + b"x" * 5000), (b"a" * 300, b"")]
    crc = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    whole = joined_crc(crc(a for a, _ in pairs), crc(b for _, b in pairs), np.array([len(b) for _, b in pairs]))
    assert whole.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_no_feature_reaches_across_documents():
    texts = [b"One two", b"", b"three", b"\n", b"four, FIVE-six"]
    words, buckets, owners = features(texts)
    assert words.tolist() == [2, 0, 1, 0, 3]
    for n, text in enumerate(texts):
        assert sorted(buckets[owners == n].tolist()) == sorted(_features(text.decode())[1])


@pytest.mark.parametrize("percent", [5, 40])
def test_same_as_counting_every_run(spark, sf0001, percent):
    documents, benchmark = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    expected = _plain(
        [tuple(r) for r in documents.select("doc_id", "text").collect()], [r[0] for r in benchmark.select("text").collect()], percent
    )
    assert sorted((tuple(r) for r in resample(documents, benchmark, percent).collect()), key=str) == expected


def test_odd_rows(odd_rows, no_rows):
    texts = [tuple(r) for r in odd_rows.select("doc_id", "text").collect()]
    found = sorted((tuple(r) for r in resample(odd_rows, odd_rows.where("doc_id = 2"), 50).collect()), key=str)
    assert found == _plain(texts, [t for i, t in texts if i == 2], 50)
    assert resample(no_rows, odd_rows).count() == 0
    assert resample(odd_rows, no_rows).count() == len(texts)
