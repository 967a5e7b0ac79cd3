"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept; its result is
written as Parquet and read again, so a lost executor repeats one stage at most.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.llm import minhash_dedup, mixing, packing, personal_data, quality_rules
from bronzeline.llm.storage import stored
from bronzeline.workspace import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of a text that has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules or lose too much text."""
    return _recounted(quality_rules.keep_clean(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(personal_data.redact_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for, in the order of training."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill sequences of fixed length with the documents' tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("clean lines", clean_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
