"""Each text operator over the tables of a folder, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.llm import (
    bpe,
    disclosure,
    language,
    licenses,
    mixing,
    near_copies,
    quality,
    secrets,
    source_terms,
    top_vectors,
    vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of every document."""
    return quality.judge(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-copies that every document belongs to."""
    return near_copies.components(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and of the text they decode to."""
    return bpe.encode_documents(_table(spark, folder, "documents")).drop("ids")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language.identify(documents, language.fit(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return top_vectors.nearest(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, and of the words that give it away."""
    return disclosure.find_personal_data(_table(spark, folder, "documents"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A short code of every vector and what it loses."""
    return vector_codes.encode(_table(spark, folder, "embeddings"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which words."""
    return source_terms.divergence(_table(spark, folder, "documents"))
