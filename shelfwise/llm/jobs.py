"""Corpus jobs: each takes a Spark session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import (clustering, decontamination, embedding_dedup, exact_dedup, html_text, mixing, near_dedup, packing,
                           quality, sharding, source_audit, toxicity, training_order)
from shelfwise.llm.shared import table
from shelfwise.llm.tokens import vocabulary_path
from shelfwise.sources.tables import run_dir


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts, and which row of each stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar shingle sets, and which row of each stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order of training that gives sources their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=24)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All token sequences with their place in the order of training, written in shards to the shared folder."""
    order = training_order.training_order(table(spark, folder, "documents"), vocabulary_path())
    return training_order.write_shards(order, run_dir(spark, "training-shards"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.page_texts(table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly parallel embeddings with the same label, and which of each stays."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in items of the benchmark, and in which."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 16, its distance and the clusters' spread."""
    return clustering.cluster_vectors(table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and the terms that mark each."""
    return source_audit.source_divergence(table(spark, folder, "documents"))
