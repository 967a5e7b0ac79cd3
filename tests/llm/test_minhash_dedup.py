"""Near-duplicates against a comparison of all pairs."""

import itertools
import random
from collections import Counter

import numpy as np

from bronzeline.llm.minhash_dedup import differences, drop_near_duplicates, near_duplicate_classes, overlap, shingles, signature


def _similarity(a: str, b: str) -> float:
    bags = []
    for text in (a, b):
        words = text.split()
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


def _expected(texts: dict[int, str]) -> dict[int, int]:
    """Smallest id reachable by pairs of similarity 0.8 or more."""
    root = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if _similarity(texts[a], texts[b]) >= 0.8]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _made_up_texts(seed: int) -> dict[int, str]:
    rng = random.Random(seed)
    texts = {}
    for group in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(30, 400))]
        if group % 3 == 0:
            words = words[:20] * 8  # repeated shingles weigh more than once
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(0, 8)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(900)}"
            texts[len(texts)] = " ".join(copy)
    return texts


def test_classes_equal_those_of_all_pairs(spark):
    texts = _made_up_texts(1)
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = _expected(texts)
    assert {r["doc_id"]: r["class_id"] for r in got} == expected
    sizes = Counter(expected.values())
    assert all(r["class_size"] == sizes[r["class_id"]] and r["kept"] == (r["doc_id"] == r["class_id"]) for r in got)


def test_signatures_agree_as_often_as_the_texts_overlap():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(1, 2**63, 300, dtype=np.uint64))
    for most in (1, 9):
        a = (keys, rng.integers(1, most + 1, 300))
        b = (keys[60:], rng.integers(1, most + 1, 240))
        agree = (signature(*a, slots=4096) == signature(*b, slots=4096)).mean()
        assert abs(agree - overlap(a, b)) < 0.04


def test_shingles_count_repeats():
    _, counts = shingles("a b c d e a b c d e")
    assert sorted(counts) == [1, 1, 1, 1, 2]
    assert len(shingles("two words")[0]) == 1 and len(shingles(" ")[0]) == 0


def test_odd_rows(odd_rows, no_rows):
    got = near_duplicate_classes(odd_rows).collect()
    assert len(got) == odd_rows.count()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["class_id"] == by_id[2]["class_id"] == 1 and by_id[1]["class_size"] == 3
    assert all(by_id[i]["kept"] and by_id[i]["class_size"] == 1 for i in (3, 4, 5, None))
    kept = drop_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]
    assert near_duplicate_classes(no_rows).count() == drop_near_duplicates(no_rows).count() == 0


def test_an_id_on_two_texts_keeps_one_row_of_each_class(spark):
    one, two = (" ".join(f"{k}{i}" for i in range(40)) for k in "ab")
    rows = spark.createDataFrame([(1, one), (5, one), (5, two), (7, two), (None, two)], "doc_id long, text string")
    kept = drop_near_duplicates(rows).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, one), (5, two)]


def test_similar_texts_share_differences_unless_both_are_similar_to_the_leader():
    rng = random.Random(5)
    for _ in range(3000):
        leader, a = ([f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 120))] for _ in range(2))
        a = (leader if rng.random() < 0.7 else a)[: rng.randrange(5, 120)] * rng.randrange(1, 3)
        b = list(a)
        for _ in range(rng.randrange(3)):
            b[rng.randrange(len(b))] = "other"
        x, y, known = (shingles(" ".join(words)) for words in (a, b, leader))
        if overlap(x, y) >= 0.8 and min(overlap(x, known), overlap(y, known)) < 0.8:
            (own, least), (other, fewest) = differences(x, known), differences(y, known)
            assert len(np.intersect1d(own, other)) >= max(least, fewest) > 0


def test_links_outside_the_main_class_of_a_large_group(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(120):
        copy = list(base)
        for _ in range(rng.choice((1, 2, 3, 5, 6))):  # the last two are mostly just below the threshold
            copy[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts[2 * i] = " ".join(copy)
        if i % 5 == 0:
            texts[2 * i + 1] = " ".join(copy[:-1])
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == _expected(texts)


def test_links_between_revisions_that_many_texts_share(spark):
    """Many texts hold one of a few revisions of a base text, each with edits of its own or cut short."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    revisions = []
    for r in range(4):
        revision = list(base)
        for k in rng.sample(range(120), 3 + r):
            revision[k] = f"r{r}-{k}"
        revisions.append(revision)
    texts = {}
    for i in range(240):
        copy = list(rng.choice([base, *revisions]))
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(copy[: rng.choice((120, 120, 105, 97))])
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == _expected(texts)
