"""The training-data jobs over a folder of tables: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pennant.llm import (
    benchmarks,
    bpe,
    language,
    licences,
    lines,
    mixing,
    near_duplicates,
    passages,
    quality,
    toxicity,
    vectors,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), vocabulary_path())


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the certified quality rules."""
    return quality.judge_quality(_table(spark, data_dir, "documents"),
                                 _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and its spans of other languages."""
    return language.predict_languages(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on part of the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"),
                                    _table(spark, data_dir, "labels"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector."""
    return vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates.near_duplicate_report(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    docs = _table(spark, data_dir, "documents")
    return lines.drop_repeated_lines(docs.select("doc_id", "text"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages of documents that repeat an earlier document."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return benchmarks.overlap_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, at unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
