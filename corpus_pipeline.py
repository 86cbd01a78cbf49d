"""From raw documents to training sequences, in stages that are each written and read again.

Low-quality documents, near duplicates and documents with benchmark items go; personal data is masked;
what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.llm import decontamination, ngram_join, packing, pii, quality, text
from fleet_signals.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scored = quality.score_quality(docs, text.read(spark, folder, "labels"))
    return text.join_ids(docs, materialize(scored.where("NOT keep").select("doc_id").distinct(), "rejected"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 percent of five-word shingles."""
    found = ngram_join.jaccard_components(docs, words=5, percent=80)
    return text.join_ids(docs, materialize(found.where("doc_id <> component_id").select("doc_id").distinct(), "copies"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    found = decontamination.contaminated(docs, text.read(spark, folder, "benchmark"))
    return text.join_ids(docs, materialize(found.select("doc_id"), "leaks"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``[EMAIL]`` and the like in place of personal data."""
    masked = pii.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = text.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
