"""The training-data operators over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzeline.llm import (
    byte_pairs,
    embedding_dedup,
    importance,
    language_id,
    license_scan,
    minhash_dedup,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
)
from bronzeline.workspace import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality_classifier.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in almost the same direction."""
    return embedding_dedup.linked_vectors(read_table(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are almost the same."""
    return minhash_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents survive line-first cleaning, and the counts behind it."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return packing.packed_documents(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document."""
    return sharding.balanced_shards(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the documents that name theirs."""
    return language_id.document_languages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences documents name or quote."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return token_alignment.alignment_report(read_table(spark, folder, "documents"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and which are drawn by it."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as hashes."""
    return byte_pairs.round_trip_digests(read_table(spark, folder, "documents"))
