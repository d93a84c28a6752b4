"""Prepare a raw corpus for training: ``STAGES`` in order, each over all that the one
before it kept. Every stage takes ``(spark, docs, data_dir)``; all but the last return
the columns of ``documents``, and the mix each row's place in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import languages, lines, mixing, packing, similar
from basketry.session import checkpoint_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language (no text or no letters); name the language
    where it is missing. Rows that repeat a ``doc_id`` share its first prediction. Without any
    labelled document no language is known, and only those without letters go."""
    profiles = languages.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.detect_language(docs, profiles) \
        .where(F.col("lang_pred") != languages.UNKNOWN) \
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.min("lang_pred").alias("_lang"))
    known = docs.join(found, F.col("doc_id") == F.col("_doc"))
    return known.select(*(F.coalesce("lang", "_lang").alias("lang") if c == "lang" else F.col(c) for c in docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing is left."""
    cleaned = lines.drop_repeated_lines(docs)
    counted = F.length("text").cast("long")
    return cleaned.where(F.trim("text") != "").select(
        *(counted.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return similar.without_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, shuffled into one another."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, in the order of the mix."""
    shards = docs.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_position")
    return packing.pack_documents(shards)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet below the
    shared checkpoint folder and read again by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = checkpoint_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
