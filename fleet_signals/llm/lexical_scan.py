"""Ranked search for items whose terms are counted straight from the documents' text.

The terms of all items form one Aho-Corasick automaton that every task holds. Guards around each term
make it match whole terms only. The first scan counts the documents of each term, the second scores
documents and keeps each item's best; no index of the documents is written or shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.llm import text

#: Item text in one automaton; more items are ranked by further scans.
BLOCK_BYTES = 2_000_000
#: Scores (documents times items) that are held at once.
STEP_SCORES = 4_000_000

#: Bytes of terms, with A-Z in lower case; all others become a space, the guard between terms.
TERM = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(item: str) -> list[str]:
    """The terms of a text, each byte as one character."""
    return item.encode().translate(TERM).decode("latin-1").split(" ")


def automaton(words: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for n, word in enumerate(words):
        found.add_word(f" {word} ", n)
    found.make_automaton()
    return found


def scan(texts: pa.Array, machine: ahocorasick.Automaton, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; and the text, term and count of each known term in it."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    nothing, guard = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    data, at = text.text_bytes(pc.binary_join_element_wise(texts, nothing, guard))
    plain = b" " + data.tobytes().translate(TERM)
    solid = np.frombuffer(plain, np.uint8) != 32
    begins = np.flatnonzero(solid[1:] & ~solid[:-1])
    size = np.diff(np.searchsorted(begins, at))
    hits = np.fromiter(chain.from_iterable(machine.iter(plain.decode("latin-1"))), np.int64).reshape(-1, 2) if known else np.empty((0, 2), np.int64)
    key, count = np.unique((np.searchsorted(at, hits[:, 0] - 1, "right") - 1) * max(known, 1) + hits[:, 1], return_counts=True)
    return size, key // max(known, 1), key % max(known, 1), count


def _statistics(shared: Broadcast):
    """(term, total): documents of each term; documents with terms (-1); all terms (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        machine, total = automaton(words), np.zeros(len(words) + 2, np.int64)
        for batch in text.steps(batches, text.SMALL_STEP):
            size, _, term, _ = scan(batch["text"], machine, len(words))
            total[:-2] += np.bincount(term, minlength=len(words))
            total[-2:] += (size.sum(), np.count_nonzero(size))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(place < len(words), place, place - len(words) - 2)), pa.array(total[place])], ["term", "total"])
    return run


def _top(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's k best rows; ties go to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return item[rank < k], doc[rank < k], score[rank < k]


def _best(shared: Broadcast, documents: int, length: int, k: int):
    """(item, doc_id, score): the k best documents of a partition for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, at, owner, times, items = shared.value
        machine = automaton(words)
        best, floor = tuple(np.empty(0, np.int64) for _ in range(3)), np.ones(items, np.int64)
        for batch in text.steps(batches, text.SMALL_STEP):
            for a in range(0, batch.num_rows, max(1, STEP_SCORES // items)):
                part = batch.slice(a, max(1, STEP_SCORES // items))
                size, row, term, count = scan(part["text"], machine, len(words))
                stretch = 75 + 25 * size * documents // length
                value = weights[term] * (10**9 * count // (1000 * count + 12 * stretch[row]))
                share = at[term + 1] - at[term]
                entry = np.repeat(at[term] - np.cumsum(share) + share, share) + np.arange(share.sum())
                score = np.zeros(part.num_rows * items, np.int64)
                np.add.at(score, np.repeat(row, share) * items + owner[entry], np.repeat(value, share) * times[entry])
                doc, item = np.nonzero(score.reshape(-1, items) >= floor)
                found = (item, part["doc_id"].to_numpy()[doc], score.reshape(-1, items)[doc, item])
                best = _top(*(np.concatenate(x) for x in zip(best, found, strict=True)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) >= k)
                floor[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "doc_id", "score"])
    return run


def _rank_block(docs: DataFrame, items: list[tuple[int | None, list[str]]], k: int) -> DataFrame:
    spark = docs.sparkSession
    counted = [Counter(t for part in texts for t in terms(part) if t) for _, texts in items]
    words = sorted(set().union(*counted))
    number = {w: n for n, w in enumerate(words)}
    found = docs.select("text").mapInArrow(_statistics(spark.sparkContext.broadcast(words)), "term long, total long")
    total = {r.term: r.total for r in found.groupBy("term").agg(F.sum("total").alias("total")).collect()}
    n, length = total.get(-1, 0), max(total.get(-2, 0), 1)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * total.get(t, 0) + 1))) for t in range(len(words))], np.int64)
    uses = sorted((number[w], i, c) for i, count in enumerate(counted) for w, c in count.items())
    term, owner, times = np.array(uses, np.int64).reshape(-1, 3).T
    shared = spark.sparkContext.broadcast((words, weights, np.searchsorted(term, np.arange(len(words) + 1)), owner, times, len(items)))
    ranked = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(_best(shared, n, length, k), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "item long, item_id long")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` best documents with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of digits, letters and all
    characters beyond ASCII, with A-Z in lower case. A term weighs the more, the fewer documents hold it;
    its repeats in a document count less and less, and less in documents longer than average. Everything
    but the weights' logarithm is in whole numbers. Ties go to the smaller doc_id.

    Null and empty texts have no terms. Texts that share an item_id, also a missing one, form one item;
    repeated rows of it count once. Repeated documents count and rank each; one without an id counts but
    cannot rank. Empty tables give no rows.
    """
    spark = docs.sparkSession
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = -(-(size or 0) // BLOCK_BYTES)
    place = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = items.where(place == block).groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")).orderBy("item_id").collect()
        if part:
            out = out.union(_rank_block(docs, [(r.item_id, r.texts) for r in part], k))
    return out
