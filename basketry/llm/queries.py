"""Jobs of ``(spark, data_dir)`` over the ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import (alignment, embeddings, fingerprints, languages, licenses, manifest, mixing, packing,
                          scoring, sharding, similar, token_files)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from each document."""
    return mixing.mixed_words(_documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1,024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return languages.document_languages(_documents(spark, data_dir))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in the corpus's token files, read back from them."""
    return token_files.token_file_digest(_documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and their likeness."""
    return fingerprints.edited_fingerprints(_documents(spark, data_dir))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies and its number of links."""
    return similar.similar_documents(_documents(spark, data_dir))


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's group of near-duplicate vectors and its number of links."""
    return embeddings.near_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 16 contiguous shards of equal byte size."""
    return sharding.shard_documents(_documents(spark, data_dir))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.license_report(_documents(spark, data_dir))


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest of the corpus, proved against its root."""
    return manifest.manifest_audit(_documents(spark, data_dir))


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer relate in each document."""
    return alignment.align_tokens(_documents(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds each document."""
    return scoring.document_scores(_documents(spark, data_dir))
