"""Toxicity of documents by a support vector machine with a string kernel.

The kernel compares words by their subsequences of three letters. Each occurrence counts less the
wider it is spread, so ``id*iot`` or ``iidiot`` still resemble ``idiot``. Single letters in a row
(``i d i o t``) are read as one word.

Training sees a bounded number of labelled documents. A toxic document need not be toxic in every
word, so words are the examples: those that set toxic documents apart, against words of clean ones.
The kernel is approximated by its values at a few landmark words (Nyström). The trained machine is a
weighted sum of kernels at the landmarks, which folds into one weight for each letter triple; scoring
a word is a sum over its triples. A document scores as its most toxic word does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.llm import text

#: Labelled documents that training reads of each class, at most.
TRAIN_DOCS = 4000
#: Example words of toxic and clean documents, and landmarks, at most.
TOXIC_WORDS, CLEAN_WORDS, LANDMARKS = 2000, 30_000, 300
#: Least log-likelihood gain from a word's own share of toxic documents that makes it an example.
GAIN = 10
#: Letters from the first to the last of a triple, at most.
REACH = 7
#: Factor for each letter that a triple spans.
DECAY = 0.7
#: Letters a-z are 1 to 26, bytes of other letters share 27 to 63; whatever is 0 only widens a triple.
LETTER = np.zeros(256, np.int64)
LETTER[97:123] = np.arange(1, 27)
LETTER[128:] = 27 + np.arange(128) % 37
#: Margins below this are all clean, and need no exact value.
FLOOR = -0.5


def triples(low: np.ndarray, begin: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, letter triple, weight) of all triples within words, one shape of triple at a time."""
    word = np.repeat(np.arange(len(begin)), size)
    letter = LETTER[low[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]]
    for last in range(2, REACH + 1):
        for middle in range(1, last):
            a, b, c = letter[:-last], letter[middle:middle - last], letter[last:]
            inside = (word[:-last] == word[last:]) & (a * b * c > 0)
            yield word[:-last][inside], (a[inside] << 12) + (b[inside] << 6) + c[inside], DECAY ** (last + 1)


def merged(word: np.ndarray, triple: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' vectors at length 1, with one entry for each word and triple."""
    key, place = np.unique(word << 18 | triple, return_inverse=True)
    value, word = np.bincount(place, value, len(key)), key >> 18
    return word, key & (1 << 18) - 1, value / np.sqrt(np.bincount(word, value * value, n))[word]


def vectors(low: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, triple, value) of the words' vectors."""
    parts = [(w, t, np.full(len(w), x)) for w, t, x in triples(low, begin, size)]
    return merged(*(np.concatenate(p) for p in zip(*parts, strict=True)), len(begin))


def margins(table: np.ndarray, bias: float, low: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The machine's margin for each word, FLOOR at least.

    Taking repeated triples apart makes a vector seem shorter and so its margin larger. Only words
    that pass FLOOR even so need their exact vector.
    """
    total, norm = np.zeros(len(begin)), np.full(len(begin), 1e-9)
    for word, triple, weight in triples(low, begin, size):
        total += weight * np.bincount(word, table[triple], len(begin))
        norm += weight * weight * np.bincount(word, minlength=len(begin))
    near = np.flatnonzero(total / np.sqrt(norm) + bias > FLOOR)
    margin = np.full(len(begin), FLOOR)
    if len(near):
        word, triple, value = vectors(low, begin[near], size[near])
        margin[near] = np.maximum(FLOOR, np.bincount(word, value * table[triple], len(near)) + bias)
    return margin


def cover(docs_of: list[np.ndarray], times: int = 2) -> list[int]:
    """Picks the lists that explain most documents not yet explained ``times`` times, best first.

    A word that merely stands beside insults, as in a copied passage, explains nothing new.
    """
    need = np.full(1 + max((d.max() for d in docs_of if len(d)), default=0), times)
    left, picked = set(range(len(docs_of))), []
    while left:
        gain = {k: int((need[docs_of[k]] > 0).sum()) for k in left}
        best = max(gain, key=lambda k: (gain[k], -k))
        if gain[best] < 3:
            break
        need[docs_of[best]] -= 1
        picked.append(best)
        left = {k for k in left if gain[k] > 2} - {best}
    return picked


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(w) for w in words], int)
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size


def train(toxic: list[bytes], clean: list[bytes], landmarks: list[bytes]) -> tuple[np.ndarray, float]:
    """(weight of each letter triple, bias) of the machine that tells toxic words from clean ones."""
    at, mark, size = vectors(*_joined(landmarks))
    marks, place = np.unique(mark, return_inverse=True)
    basis = np.zeros((len(marks), len(landmarks)))
    basis[place, at] = size
    among = basis.T @ basis
    word, triple, value = vectors(*_joined(toxic + clean))
    shared = np.isin(triple, marks)
    word, triple, value = word[shared], np.searchsorted(marks, triple[shared]), value[shared]
    kernel = np.column_stack([np.bincount(word, value * column[triple], len(toxic) + len(clean)) for column in basis.T])
    spread, axes = np.linalg.eigh(among)
    real = spread > 1e-6 * spread[-1]
    nystroem = axes[:, real] / np.sqrt(spread[real])
    x = np.column_stack([kernel @ nystroem, np.ones(len(kernel))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = 20 * np.repeat([1.0, len(toxic) / max(1, len(clean)) * 4], [len(toxic), len(clean)])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):  # Newton steps on the squared hinge loss end when the set of errors stays
        wrong = y * (x @ w) < 1
        a = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(ridge + a.T @ x[wrong], a.T @ y[wrong])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    table = np.zeros(64**3)
    table[marks] = basis @ (nystroem @ w[:-1])
    return table, float(w[-1])


def _worst(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value
        for batch in text.steps(batches):
            low, begin, size, at = text.spans(batch["text"])
            _, first, word = np.unique(text.codes(low, begin, size), return_index=True, return_inverse=True)
            value = margins(table, bias, low, begin[first], size[first])[word]
            single = np.flatnonzero(np.diff(np.concatenate([[0], (size == 1) & (LETTER[low[begin]] > 0), [0]]).astype(int)))
            for a, b in single.reshape(-1, 2).tolist():  # rows of single letters; they may not cross texts
                for k in range(np.searchsorted(at, a, "right") - 1, np.searchsorted(at, b)):
                    one, end = max(a, at[k]), min(b, at[k + 1])
                    if end - one > 2:
                        value[one] = max(value[one], margins(table, bias, low[begin[one:end]], np.array([0]), np.array([end - one]))[0])
            full = at[:-1] < at[1:]
            worst = np.full(batch.num_rows, FLOOR)
            worst[full] = np.maximum.reduceat(value, at[:-1][full])
            yield pa.record_batch({"doc_id": batch["doc_id"], "margin": worst})
    return run


def _letters(words: list[str]) -> list[bytes]:
    """The words that have a letter triple."""
    coded = [w.encode() for w in words]
    return [w for w in coded if (LETTER[np.frombuffer(w[:REACH], np.uint8)] > 0).sum() > 2]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, ...), from 0 (clean) to 1 (toxic).

    ``labels`` (doc_id, toxic, ...) says which documents to learn from; a null label is ignored. A text
    without words counts as clean. If either class has no labels, every document scores the share of
    toxic labels. Repeated rows are scored alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    chosen = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCS).union(
        labels.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCS))
    sample = docs.join(F.broadcast(chosen), "doc_id").cache()
    of = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(of) < 2:
        return docs.select("doc_id", F.lit(float(sum(k * n for k, n in of.items()) / max(1, sum(of.values())))).alias("score"))

    number = F.dense_rank().over(Window.orderBy("doc_id"))
    words = (sample.withColumn("number", number).select("toxic", "number", F.explode(F.array_distinct(F.split(F.lower("text"), "[ \\t-\\r]+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"), F.collect_list(F.when(F.col("toxic") == 1, F.col("number"))).alias("docs")))
    share = of[1] / (of[0] + of[1])
    both = F.col("bad") + F.col("good")
    gain = F.col("bad") * F.log(F.col("bad") / (both * share)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0)
    toxic = words.where(F.col("bad") > both * share).withColumn("gain", gain).where(F.col("gain") > GAIN).orderBy(F.desc("gain"), "word").limit(TOXIC_WORDS).toPandas()
    clean = words.where("good > 0").where(F.col("bad") <= both * share).orderBy(F.desc(F.col("good") > 20), F.xxhash64("word")).limit(CLEAN_WORDS).select("word").toPandas()
    bad = _letters([toxic["word"][k] for k in cover([np.array(d, int) for d in toxic["docs"]])])
    good = _letters(clean["word"].tolist())
    if not bad or not good:
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train(bad, good, bad[:LANDMARKS // 2] + good[:LANDMARKS // 2]))
    judged = lambda rows: rows.select("doc_id", "text").mapInArrow(_worst(shared), "doc_id long, margin double")
    seen = judged(sample).join(F.broadcast(chosen), "doc_id").toPandas()
    sample.unpersist()
    slope, middle = calibrate(seen["margin"].to_numpy(), seen["toxic"].to_numpy(float))
    return judged(docs).select("doc_id", (1 / (1 + F.exp(slope * (middle - F.col("margin"))))).alias("score"))


def calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(slope, middle) of the logistic curve through the margins, both classes weighing the same."""
    x, weight = np.column_stack([margin, np.ones(len(margin))]), np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-6 * w
        w = w + np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), slope), -3, 3)
    steep = max(float(w[0]), 1e-3)
    return steep, -float(w[1]) / steep
