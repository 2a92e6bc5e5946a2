"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that works on all documents
its predecessor kept. Its result is written and read again before the next stage,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verba.llm import bpe, mixing, near_copies, quality, secrets
from verba.operators.materialize import materialize


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies, which share four fifths of their five-word shingles."""
    return near_copies.one_of_each(docs, near_copies.Likeness(words=5, percent=80))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials taken out of their texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document in the mix."""
    return bpe.encode_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
