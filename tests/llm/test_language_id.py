"""Languages of held-out documents, and of single words in mixed text."""

import numpy as np
from pyspark.sql import functions as F

from bronzeline.llm.language_id import LanguageModel, WordScores, document_languages, identify, label_texts, marginals, split_words
from bronzeline.workspace import read_table


def test_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang", "n_chars"), "doc_id")
    got = found.where("lang is not null and lang_pred != 'und'").toPandas()
    assert len(got) > 100 and (got["lang"] == got["lang_pred"]).mean() > 0.97


def test_words_of_mixed_text_get_their_own_language(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("lang in ('en', 'de') and n_chars between 400 and 4000")
    rows = docs.orderBy(F.xxhash64("doc_id")).limit(240).collect()
    model = LanguageModel([r["text"] for r in rows[40:]], [r["lang"] for r in rows[40:]])
    parts = {k: next(r["text"].split()[:20] for r in rows[:40] if r["lang"] == k) for k in ("en", "de")}
    found, _, _ = label_texts([" ".join(parts["en"] + parts["de"] + parts["en"])], WordScores(model))
    right = [model.languages.index(k) for k in ("en", "de", "en") for _ in range(20)]
    assert (found.argmax(axis=1) == np.array(right)).mean() > 0.85


def test_text_without_blanks_is_read_whole_and_weighs_by_its_length():
    # Made-up sentences, strung together at random.
    parts = {
        "en": ["the harbour was closed ", "every ship came in before noon ", "nobody asked for the list "],
        "ja": ["港は昨日から閉まっています。", "船は昼までに着きました。", "誰もそれを聞きませんでした。"],
        "zh": ["港口从昨天起就关闭了。", "每艘船都在中午之前到达。", "没有人要过这份名单。"],
    }
    rng = np.random.default_rng(0)
    write = lambda lang, n: "".join(rng.choice(parts[lang], n))
    langs = [k for k in parts for _ in range(40)]
    scores = WordScores(LanguageModel([write(k, 12) for k in langs], langs))
    texts = [write("zh", 20) + " the harbour was closed", write("ja", 3) + write("zh", 30), "the ship came in " + write("ja", 20)]
    assert identify(texts, scores)[0] == ["zh", "zh", "ja"]


def test_long_runs_are_cut_without_losing_letters():
    run = "".join(chr(97 + i * 7 % 26) for i in range(200))
    for text in (run, "港口从昨天起就关闭了", "x1" * 40, "one two"):
        pieces = split_words(text)
        assert {text[i : i + 3] for i in range(len(text) - 2) if " " not in text[i : i + 3]} <= {p[i : i + 3] for p in pieces for i in range(len(p) - 2)}
    assert len(split_words(run)) > 20 and split_words("one two") == ["one", "two"]


def test_forward_backward_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    real = np.array([[True, True, True, False]])
    total, moves = np.zeros((4, 3)), np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        p = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + change[path[0], path[1]] + change[path[1], path[2]])
        for t, k in enumerate(path):
            total[t, k] += p
        moves[path[0], path[1]] += p
        moves[path[1], path[2]] += p
    found, steps = marginals(scores, real, change)
    assert np.allclose(found[0], total / total[0].sum()) and np.allclose(steps, moves / total[0].sum())


def test_odd_rows(odd_rows, no_rows):
    got = {r["doc_id"]: r for r in document_languages(odd_rows).collect()}
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (3, 4, 5))
    assert got[1]["lang_pred"] in ("en", "de") and document_languages(odd_rows).count() == odd_rows.count()
    assert document_languages(no_rows).count() == 0
    unnamed = odd_rows.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in document_languages(unnamed).collect()} == {"und"}
