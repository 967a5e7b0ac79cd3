"""The stages from raw documents to packed sequences."""

import corpus_pipeline
from bronzeline.llm.personal_data import pattern_spans
from bronzeline.workspace import read_table


def _stages(spark, docs, folder):
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(path := f"{folder}/{len(found)}")
        docs = spark.read.parquet(path)
        found.append(docs)
    return found


def test_each_stage_does_its_work(spark, sf001, scratch):
    docs, clean, unique, private, mixed, packed = _stages(spark, read_table(spark, sf001, "documents"), scratch)
    assert docs.columns == clean.columns == unique.columns == private.columns == mixed.columns
    assert 0.5 * docs.count() < clean.count() < docs.count()
    assert 0.5 * clean.count() < unique.count() < clean.count() and unique.count() == private.count()
    assert unique.select("text").distinct().count() == unique.count()
    assert not any(pattern_spans(r["text"]) for r in private.select("text").collect())
    assert mixed.select("doc_id").distinct().count() <= private.count()
    assert packed.select("doc_id").distinct().count() == mixed.select("doc_id").distinct().count()


def test_odd_rows(spark, odd_rows, no_rows, scratch):
    assert _stages(spark, odd_rows, scratch + "/odd")[-1].count() > 0
    assert _stages(spark, no_rows, scratch + "/none")[-1].count() == 0


def test_run(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
