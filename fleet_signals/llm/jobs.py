"""Corpus jobs over a folder of tables: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.llm import (
    clustering,
    decontamination,
    lexical_scan,
    lm_scoring,
    ngram_join,
    packing,
    pii,
    quality,
    repeated_passages,
    text,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)

#: Hosts and paths with a fixed verdict; a rule also holds for subdomains and longer paths.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def fold(number: int) -> Column:
    """Whether a document is in one of five fixed parts of the corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == number, F.lit(False))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the strictly written spans, all spans."""
    found = pii.find_pii(text.read(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.expr(f"filter(base, m -> m.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in pii.STRICT]
    return found.select("doc_id", *counts, F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document whether it contains benchmark items, which ones, and how close the closest is."""
    docs = text.read(spark, folder, "documents")
    found = decontamination.contaminated(docs, text.read(spark, folder, "benchmark"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"), "item_ids", "similarity")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document."""
    return token_counts.count_tokens(text.read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels; the rest is held out."""
    scored = toxicity.score_toxicity(text.read(spark, folder, "documents"), text.read(spark, folder, "labels").where(~fold(0)))
    return scored.select("doc_id", fold(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 percent of their three-word shingles."""
    return ngram_join.jaccard_components(text.read(spark, folder, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(text.read(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document, learnt from four fifths of them; the rest is held out."""
    scored = lm_scoring.score_documents(text.read(spark, folder, "documents"), learn=~fold(1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = vector_search.quantized(text.read(spark, folder, "embeddings"))
    return vector_search.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text, its source and the source's part in its language."""
    return quality.score_quality(text.read(spark, folder, "documents"), text.read(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's URL. The number in a URL's path is the id of the document behind it, so
    URLs of documents labelled as bad are the examples to block."""
    pages = text.read(spark, folder, "pages")
    document = F.expr("try_cast(nullif(regexp_extract(url, '/([0-9]{1,18})(?:[^0-9/].*)?/?$', 1), '') AS LONG)")
    labels = text.read(spark, folder, "labels").select(F.col("doc_id").alias("document"), (1 - F.col("quality")).alias("bad"))
    labelled = pages.select("url", document.alias("document")).join(labels, "document")
    return url_filter.judge_urls(pages, labelled, URL_RULES)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurred before in 100-byte strings, and a digest of what remains."""
    docs = text.read(spark, folder, "documents")
    kept = repeated_passages.drop_repeated_passages(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.begin)
    return kept.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by its terms."""
    return lexical_scan.rank_documents(text.read(spark, folder, "documents"), text.read(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, its distance and how tight the clusters are."""
    found = clustering.cluster_vectors(text.read(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
