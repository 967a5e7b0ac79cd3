"""Counts of the quality rules against plain loops, and the verdicts of line-first cleaning."""

import re

import pytest

from bronzeline.llm.quality_rules import judge_texts, keep_clean, quality_verdicts
from bronzeline.workspace import read_table
from tests.llm.conftest import PROSE


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    again = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


@pytest.mark.parametrize("table", ["sf0001", "odd", "odd_rows"])
def test_counts(spark, request, table):
    docs = request.getfixturevalue(table)
    docs = read_table(spark, docs, "documents") if isinstance(docs, str) else docs
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = judge_texts(docs.select("text")).select("text", *columns).collect()
    assert len(got) == docs.count()
    for row in got:
        assert tuple(row)[1:] == _counts(row["text"])


def test_bad_lines_go_and_good_ones_stay(spark):
    good = [PROSE, "The harbour has a new owner since May, and he means to open it again."]
    bad = ["Home | News | Boats | Contact", "All rights reserved.", "SHIPS!! SHIPS!! $$$ ***"]
    docs = spark.createDataFrame([(1, "\n".join([bad[0], good[0], bad[1], bad[2], good[1]]), "k")], "id int, text string, kept string")
    assert [tuple(r) for r in keep_clean(docs).collect()] == [(1, "\n".join(good), "k")]


def test_texts_that_lose_too_much_are_rejected(spark):
    furniture = "\n".join(f"Harbour{i} | Boats{i} | Crews{i} | Home{i}" for i in range(20))
    docs = spark.createDataFrame([(1, PROSE), (2, PROSE + "\n" + furniture)], "doc_id int, text string")
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_verdicts(docs).collect()} == {1: (False, True), 2: (False, False)}


def test_odd_rows(odd_rows, no_rows):
    assert keep_clean(odd_rows).columns == odd_rows.columns
    assert {r["doc_id"] for r in keep_clean(odd_rows).collect()} >= {1, 2}
    assert keep_clean(odd_rows).where("doc_id in (3, 4, 5)").count() == 0
    assert quality_verdicts(no_rows).count() == keep_clean(no_rows).count() == 0
