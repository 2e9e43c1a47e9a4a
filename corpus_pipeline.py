"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet and gives the next stage what it wrote.
All stages but the last return documents, with the columns they came with,
also where these are named like a stage's own results.  A null text counts as an
empty one; rows that repeat an id are judged one by one, except that near copies
are dropped by id; rows with a null id stay unless their text is bad or a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, jaccard_join, mixing, packing, quality
from tessera.llm.session import prepare_session
from tessera.session import scratch_folder

QUALITY_THRESHOLD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    prepare_session(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    own = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns})
    scored = quality.score_quality(own, quality.fit_quality(docs, labels), "own_text")
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts."""
    prepare_session(spark)
    groups = jaccard_join.similar_groups(docs, words=5, percent=80)
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources by weight: a document taken several times is repeated, one taken in part is cut."""
    prepare_session(spark)
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in which related documents share a window."""
    prepare_session(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the intermediate tables stay in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = scratch_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
