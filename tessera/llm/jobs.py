"""Training-data jobs over a folder of input tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (collocations, exact_dedup, jaccard_join, language_model, lexical_search, line_dedup, mixing, packing, personal_data,
                         quality, secret_scan, vector_dedup)
from tessera.llm.session import prepare_session
from tessera.llm.spans import count_kind, spans_text

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_digest(found: DataFrame, column: str, base: list[str]) -> DataFrame:
    """Per document: the count of each base kind, a digest of the base spans, and all spans as text."""
    spans = F.col(column)
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in base],
                        F.sha2(spans_text(spans, base), 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found, "secrets", [r.kind for r in secret_scan.BASE_RULES])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs, keep="largest").drop("text")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.scan_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found, "personal", ["email", "ip", "card", "phone"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def _remainder(modulus: int) -> Column:
    """Remainder of the checksum of the document's id, by which documents are set aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder(5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= QUALITY_THRESHOLD, 1).otherwise(0).alias("predicted"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is not trained on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, _remainder(7) != 2)
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), *scored.columns[1:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), keep_ids=False)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.98 within a label."""
    return vector_dedup.link_vectors(_table(spark, folder, "embeddings"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to later documents, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item's words."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))
