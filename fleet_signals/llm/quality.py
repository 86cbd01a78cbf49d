"""Quality of documents: evidence from the text, corrected by what its site and section are like.

A logistic regression on features of the text gives each document a probability of good quality. The
mean over a site tells more about its documents, but little if there are few. So each site's mean is
shrunk towards that of the corpus, and each section's mean towards its site's, the more the fewer
documents it has. How much follows from how far sites differ beyond chance (empirical Bayes). The odds
of a document are multiplied by those of its section against those of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_signals.llm import text
from fleet_signals.session import materialize

#: Labelled documents that training reads of each class, at most.
TRAIN_DOCS = 10_000
FEATURES = ("n_words", "word_length", "distinct", "symbols", "marks", "capitals", "digits", "alone")
SYMBOL, MARK, CAPITAL, DIGIT, LETTER = (np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    b"#$%&*|<>{}[]=+^~@_\\/`", b"!?", bytes(range(65, 91)), b"0123456789", bytes([*range(65, 91), *range(97, 123), *range(128, 256)])))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes on a logarithmic scale, and shares of kinds of characters and of words."""
    for batch in text.steps(batches, text.SMALL_STEP):
        data, at = text.text_bytes(batch["text"])
        low, begin, size, first = text.spans(batch["text"])
        count = lambda mask, ends: np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])
        n = np.maximum(1, np.diff(first))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        kinds = np.unique(text.mix(text.codes(low, begin, size)) + owner.astype(np.uint64), return_index=True)[1]
        letters = np.maximum(1, count(LETTER[data], at))
        found = (np.log1p(np.diff(first)), np.log1p(np.bincount(owner, size, batch.num_rows) / n), np.bincount(owner[kinds], minlength=batch.num_rows) / n ** 0.9,
                 count(SYMBOL[data], at) / n, count(MARK[data], at) / n, count(CAPITAL[data], at) / letters, count(DIGIT[data], at) / n, count(size == 1, first) / n)
        yield pa.record_batch({**{c: batch[c] for c in ("doc_id", "site", "section")}, **{c: pa.array(x, pa.float64()) for c, x in zip(FEATURES, found, strict=True)}})


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on ``x`` and on its squares, and a constant."""
    x = np.column_stack([x, x * x])
    middle, scale = x.mean(0), x.std(0) + 1e-9
    z, w = np.column_stack([(x - middle) / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.clip(np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(len(w)), z.T @ (y - p) - w), -2, 2)
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * middle / scale).sum())


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _concentration(groups: DataFrame, mean: float) -> float:
    """Documents that a prior weighs as much as: few if the groups' means differ beyond chance."""
    chance = mean * (1 - mean)
    row = groups.agg(F.sum("n"), F.count("*"), F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2)).first()
    between = max(0.0, (row[2] - row[1] * chance) / max(1, row[0]))
    return min(1e6, max(1.0, chance / between - 1)) if between else 1e6


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """(doc_id, text_quality, site_quality, quality, keep) for every row of ``docs`` (doc_id, text, ...).

    ``site`` and ``section`` name the columns that hold a document's host and the part of it; rows
    without one form a site or section of their own. ``labels`` (doc_id, quality, ...) has 1 for good
    and 0 for bad documents. ``keep`` says that ``quality`` is at least one half. A null or blank text
    is judged by its features like any other. Without labels of both classes everything is kept.
    """
    unknown = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), unknown(site).alias("site"), unknown(section).alias("section"))
    seen = materialize(docs.mapInArrow(_features, "doc_id long, site string, section string, " + ", ".join(f"{c} double" for c in FEATURES)), "features")
    labels = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).dropDuplicates(["doc_id"])
    marked = seen.join(labels, "doc_id")
    rows = [r for k in (0, 1) for r in marked.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCS).select("label", *FEATURES).collect()]
    y = np.array([r[0] for r in rows], float)
    if len(set(y)) < 2:
        return seen.select("doc_id", *[F.lit(1.0).alias(c) for c in ("text_quality", "site_quality", "quality")], F.lit(True).alias("keep"))
    *w, constant = fit(np.array([r[1:] for r in rows], float), y).tolist()
    share = marked.agg(F.avg("label")).first()[0]
    constant += math.log(share / (1 - share)) - math.log(y.mean() / (1 - y.mean()))  # the sample may favour a class
    line = sum((F.col(c) * a + F.col(c) * F.col(c) * b for c, a, b in zip(FEATURES, w, w[len(FEATURES):], strict=False)), F.lit(constant))
    seen = seen.select("doc_id", "site", "section", (1 / (1 + F.exp(-F.least(F.greatest(line, F.lit(-30.0)), F.lit(30.0))))).alias("text_quality"))

    sections = materialize(seen.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = min(1 - 1e-6, max(1e-6, (total[1] or 0) / (total[0] or 1)))
    wide, narrow = _concentration(sites, mean), _concentration(sections, mean)
    sites = sites.select("site", ((F.col("good") + wide * mean) / (F.col("n") + wide)).alias("prior"))
    sections = sections.join(sites, "site").select("site", "section", ((F.col("good") + narrow * F.col("prior")) / (F.col("n") + narrow)).alias("site_quality"))
    odds = _odds(F.col("text_quality")) + _odds(F.col("site_quality")) - math.log(mean / (1 - mean))
    out = seen.join(sections, ["site", "section"], "left").select("doc_id", "text_quality", "site_quality", (1 / (1 + F.exp(-odds))).alias("quality"))
    return out.withColumn("keep", F.col("quality") >= 0.5)
