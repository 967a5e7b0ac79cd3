"""Quality scores on labels that the model has not seen."""

import numpy as np
from pyspark.sql import functions as F

from bronzeline.llm.quality_classifier import quality_scores, score_quality, shape
from bronzeline.workspace import read_table


def test_held_out_labels_are_ranked_right(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    found = quality_scores(read_table(spark, sf001, "documents"), labels).join(labels, "doc_id").where("held_out")
    got = found.select("score", "quality", "predicted").where("quality is not null").toPandas()
    rank = got["score"].rank()
    good = got["quality"] == 1
    n, m = good.sum(), (~good).sum()
    area = (rank[good].sum() - n * (n + 1) / 2) / (n * m)
    assert n > 20 and m > 5 and area > 0.95
    assert (got["predicted"] == got["quality"]).mean() > 0.9


def test_probabilities_are_calibrated(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    got = quality_scores(read_table(spark, sf001, "documents"), labels).join(labels, "doc_id").where("held_out").toPandas()
    assert abs(got["score"].mean() - got["quality"].mean()) < 0.08
    assert got["score"].between(0, 1).all() and not np.isnan(got["score"]).any()


def test_odd_rows(spark, odd_rows, no_rows):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = quality_scores(odd_rows, labels)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    assert got.count() == odd_rows.count() and got.where("score between 0 and 1 and predicted is not null").count() == got.count()
    assert quality_scores(no_rows, labels).count() == 0
    assert {r["score"] for r in score_quality(odd_rows, labels.limit(0)).collect()} == {0.5}


def test_texts_without_words_score_the_share_of_good_labels(spark):
    rows = [(i, "calm steady words about the sea" if i % 4 else "BUY!! NOW!! $$$") for i in range(200)] + [(900, ""), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    got = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert abs(got[900] - 0.75) < 1e-9 and got[900] == got[901]
    assert got[1] > 0.9 and got[4] < 0.1


def test_word_shapes():
    assert [shape(w) for w in ("The.", "THE!!!!", "12", "a1b")] == ["Aa.", "A!!", "9", "a9a"]
