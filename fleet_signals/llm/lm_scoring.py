"""Language-model scores of documents: context-tree weighting over bytes, and a word baseline.

Both give the log10 probability of a document's words in order, A-Z lower-cased, and of its end.
The baseline draws words independently, by their counts in the learning documents plus one half.

Words and byte contexts of all documents are counted first; every context of the learning documents
is part of the model, so it grows with them. Contexts travel packed, many in a row. The trees are cut below contexts of ``TOP`` bytes into
parts that are computed apart from each other; what they add to the contexts above, whose number
the alphabet bounds, is gathered. This gives the log probability of each distinct context and next
byte. Then all documents are scored. The values of the most frequent words and contexts go along;
rarer words meet theirs in a shuffle join, and rarer contexts are sent to where theirs lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_signals.llm import context_tree, packed, text
from fleet_signals.session import materialize

#: Bytes of context that a prediction sees at most.
DEPTH = 7
#: Bytes of the longest contexts that are gathered from all parts of the trees.
TOP = 2
#: Distinct contexts with their next byte that are computed at once.
STEP = 100_000
#: Words whose counts are sent to all executors.
FREQUENT = 200_000
#: Contexts with their next byte whose log probabilities are sent to all executors, at most.
FREQUENT_GRAMS = 2_000_000
#: Rarer contexts of documents that are sent to their values together.
QUESTIONS = 4_000_000
#: The code of the end of a document, beside those of words.
END = np.uint64(1)


def coded(texts: pa.Array) -> list[bytes]:
    """What the byte model sees of each text: lower-cased words, each with a blank, then byte 0."""
    return [b" ".join([*(t or b"").lower().split(), b"\0"]) for t in texts.cast(pa.large_binary()).to_pylist()]


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` bytes before it as a code of the context trees, and its text's index."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t for t in texts), np.uint8)
    size = np.array([len(t) for t in texts])
    gram = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        gram = gram << np.uint64(8) | data[k:len(gram) + k]
    inside = np.ones(len(gram), bool)
    for k in range(1, DEPTH + 1):
        inside[np.cumsum(size + DEPTH)[:-1] - k] = False
    return gram[inside], np.repeat(np.arange(len(texts)), size)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.steps(batches):
        found, times = np.unique(np.append(text.words(batch["text"])[0], np.full(batch.num_rows, END)), return_counts=True)
        yield pa.record_batch({"code": found.view(np.int64), "n": times})


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.steps(batches):
        found = []
        for learn in (True, False):
            texts = batch.filter(pc.equal(batch["learn"], learn))["text"]
            if len(texts):
                code, times = np.unique(packed.turned(grams(coded(texts))[0]), return_counts=True)
                found.append([code, times * learn, times])
        code, *numbers = packed.summed(found)
        yield packed.by_family(code, TOP + 1, *numbers)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each family with its distinct codes, from rows ordered by family."""
    for family, rows in groupby(packed.rows(batches, "family", "data"), key=itemgetter(0)):
        total, waiting = [np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2], []
        for _, data in rows:
            waiting.append(packed.unpack(data, np.uint64, np.int64, np.int64))
            if sum(len(w[0]) for w in waiting) > max(STEP, len(total[0])):
                total, waiting = packed.summed([total, *waiting]), []
        yield pa.record_batch({"family": pa.array([family], pa.int32()), "data": [packed.pack(*packed.summed([total, *waiting]))]})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(code, n, times) in steps that hold whole parts of the trees, from rows that hold whole families."""
    waiting, size = [], 0
    for data, in packed.rows(batches, "data"):
        columns = packed.unpack(data, np.uint64, np.int64, np.int64)
        part = packed.latest(columns[0], TOP + 1)
        begin = np.flatnonzero(part[1:] != part[:-1]) + 1
        cuts = begin[np.diff(begin // STEP, prepend=0) > 0]
        for piece in zip(*(np.split(c, cuts) for c in columns), strict=True):
            waiting, size = [*waiting, piece], size + len(piece[0])
            if size >= STEP:
                yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting, strict=True)))


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for code, n, _ in _parts(batches):
        top = context_tree.climb(context_tree.leaves(packed.turned_back(code[n > 0]), n[n > 0]), DEPTH, TOP + 1)[1]
        yield pa.record_batch({"key": top.key.view(np.int64), "zeros": top.zeros, "ones": top.ones, "split": top.split})


def _descend(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, n, times in _parts(batches):
            levels = context_tree.climb(context_tree.leaves(packed.turned_back(code[n > 0]), n[n > 0]), DEPTH, TOP + 1)[0]
            value = context_tree.log10_probability(context_tree.descend(levels, shared.value), packed.turned_back(code))
            yield packed.by_family(code, TOP + 1, times, value)
    return run


def gram_values(docs: DataFrame) -> DataFrame:
    """(family, data): packed (code, times, value), the log10 probability of each code of ``docs`` (text, learn)."""
    counts = docs.mapInArrow(_gram_counts, "family int, data binary").repartition("family").sortWithinPartitions("family")
    counts = materialize(counts.mapInArrow(_merge, "family int, data binary"), "counts")
    top = (counts.mapInArrow(_climb, "key long, zeros double, ones double, split double")
           .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).orderBy("key").toArrow())
    top = context_tree.Counts(top["key"].to_numpy().view(np.uint64), *(top[c].to_numpy() for c in ("zeros", "ones", "split")))
    shared = docs.sparkSession.sparkContext.broadcast(context_tree.descend(context_tree.climb(top, TOP, 0)[0], []))
    return materialize(counts.mapInArrow(_descend(shared), "family int, data binary"), "values")


def _size(times: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(times) * 8).astype(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, in packed.rows(batches, "data"):
        found, count = np.unique(_size(packed.unpack(data, np.uint64, np.int64, np.float64)[1]), return_counts=True)
        yield pa.record_batch({"size": found, "n": count})


def _at_least(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, in packed.rows(batches, "data"):
            code, times, value = packed.unpack(data, np.uint64, np.int64, np.float64)
            keep = _size(times) >= least
            yield pa.record_batch({"code": packed.turned_back(code[keep]).view(np.int64), "value": value[keep]})
    return run


def frequent_grams(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in order, and values of at most ``FREQUENT_GRAMS`` of the most frequent codes."""
    sizes = values.mapInArrow(_sizes, "size long, n long").groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("size")).collect()
    fits = [r["size"] for r, total in zip(sizes, np.cumsum([r["n"] for r in sizes]), strict=True) if total <= FREQUENT_GRAMS]
    if not fits:
        return np.full(1, 2**64 - 1, np.uint64), np.zeros(1)  # no code is that large
    table = values.mapInArrow(_at_least(fits[-1]), "code long, value double").toArrow()
    code = table["code"].to_numpy().view(np.uint64)
    order = np.argsort(code)
    return code[order], table["value"].to_numpy()[order]


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, value) of the codes that rows ask for. Of each family the values come first, without a ``row``."""
    for _, rows in groupby(packed.rows(batches, "family", "row", "data"), key=itemgetter(0)):
        model, table = [], None
        for _, first, data in rows:
            if first is None:
                model.append(packed.unpack(data, np.uint64, np.int64, np.float64))
                continue
            if table is None:
                code, _, value = map(np.concatenate, zip(*model, strict=True))
                order = np.argsort(code, kind="stable")
                table = code[order], value[order]
            asked, owner = packed.unpack(data, np.uint64, np.uint32)
            found, place = np.unique(owner, return_inverse=True)
            yield pa.record_batch({"row": found.astype(np.int64) + first, "value": np.bincount(place, table[1][np.searchsorted(table[0], asked)])})


def _slots(codes: np.ndarray, level: int, bits: int) -> np.ndarray:
    return codes * np.uint64(pow(0x9E3779B97F4A7C15, 2 * level + 1, 2**64)) >> np.uint64(64 - bits)


def _index(codes: np.ndarray) -> list[np.ndarray]:
    """Hash tables with places of codes. Codes that share a slot of one table, all but one, are in the next."""
    found, rest = [], np.arange(len(codes), dtype=np.int32)
    while len(rest):
        bits = len(rest).bit_length() + 1
        slot, table = _slots(codes[rest], len(found), bits), np.full(1 << bits, rest[0], np.int32)
        table[slot] = rest
        found.append(table)
        rest = rest[table[slot] != rest]
    return found


def _table(code: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Codes with their values beside them in memory, so that both are read at once."""
    table = np.empty(len(code), [("code", np.uint64), ("value", np.float64)])
    table["code"], table["value"] = code, value
    return table


def _known(frequent: np.ndarray, index: list[np.ndarray], asked: np.ndarray, owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row how many of its codes are among the ``frequent`` ones and the sum of their values; and which codes are not."""
    value, miss, other = np.zeros(len(asked)), np.zeros(len(asked), bool), None
    for level, table in enumerate(index):
        wanted = asked if other is None else asked[other]
        found = frequent.take(table[_slots(wanted, level, len(table).bit_length() - 1)])
        hit = found["code"] == wanted
        if other is None:
            value, other = found["value"].copy(), np.flatnonzero(~hit)
        else:
            value[other[hit]] = found["value"][hit]
            other = other[~hit]
    value[other], miss[other] = 0, True
    return np.bincount(owner, minlength=rows) - np.bincount(owner[other], minlength=rows), np.bincount(owner, value, rows).astype(float), miss


SCORED = pa.schema({
    "row": pa.int64(), "doc_id": pa.int64(), "learn": pa.bool_(), "n_tokens": pa.int64(), "n_bytes": pa.int64(), "hits": pa.int64(), "logs": pa.float64(),
    "rare": pa.list_(pa.int64()), "part_score": pa.float64(), "family": pa.int32(), "data": pa.binary()})


def _scores(shared):
    """A row for each document, and rows with a ``family`` that hold the rarer codes of many documents."""
    def batch_of(columns: dict, size: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in SCORED], schema=SCORED)

    def questions(first: int, waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        code, owner = map(np.concatenate, zip(*waiting, strict=True))
        order = np.argsort(code)
        asked = packed.by_family(code[order], TOP + 1, owner[order])
        return batch_of({"row": np.full(asked.num_rows, first), "family": asked["family"], "data": asked["data"]}, asked.num_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent = ((table, _index(table["code"])) for table in shared.value)
        first = row = TaskContext.get().partitionId() << 33
        waiting = []
        for batch in text.steps(batches, text.SMALL_STEP):
            size = batch.num_rows
            word, at = text.words(batch["text"])
            owner = np.repeat(np.arange(size), np.diff(at))
            hits, logs, miss = _known(*frequent_words, word, owner, size)
            rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(owner[miss], minlength=size))).astype(np.int32), word[miss].view(np.int64))
            texts = coded(batch["text"])
            code, owner = grams(texts)
            _, score, miss = _known(*frequent, code, owner, size)
            yield batch_of({
                "row": np.arange(size) + row, "doc_id": batch["doc_id"], "learn": batch["learn"], "n_tokens": np.diff(at) + 1,
                "n_bytes": [len(t) for t in texts], "hits": hits, "logs": logs, "rare": rare, "part_score": score}, size)
            waiting.append((packed.turned(code[miss]), (owner[miss] + (row - first)).astype(np.uint32)))
            row += size
            if sum(len(code) for code, _ in waiting) >= QUESTIONS:
                yield questions(first, waiting)
                first, waiting = row, []
        if waiting:
            yield questions(first, waiting)
    return run


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row.

    ``learn`` says which rows of ``docs`` (doc_id, text, ...) the model and the baseline learn from;
    null counts as true. A null or blank text is its end alone. Without learning rows every byte has
    the same probability. Repeated rows are counted and scored as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(True)).alias("learn"))
    words = docs.where("learn").select("text").mapInArrow(_word_counts, "code long, n long")
    words = materialize(words.groupBy("code").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "code").limit(FREQUENT).toArrow()
    codes, n = top["code"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    order = np.argsort(codes)
    codes, values = (codes[order], np.log10(n[order] + 0.5)) if len(top) else (np.array([END]), np.log10([0.5]))
    values_of_grams = gram_values(docs.select("text", "learn"))
    shared = docs.sparkSession.sparkContext.broadcast((_table(codes, values), _table(*frequent_grams(values_of_grams))))
    found = materialize(docs.mapInArrow(_scores(shared), (
        "row long, doc_id long, learn boolean, n_tokens long, n_bytes long, hits long, logs double, rare array<long>, part_score double, family int, data binary")), "scored")
    scored = found.where("family is null")

    seen = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count("*").alias("in_row")).join(words, "code", "left")
            .groupBy("row").agg(F.sum(F.when(seen > 0, F.col("in_row"))).alias("more_hits"), F.sum(F.col("in_row") * F.log10(seen + 0.5)).alias("more_logs")))
    asked = found.where("family is not null").select("family", "row", "data")
    rare_grams = (values_of_grams.select("family", F.lit(None).cast("long").alias("row"), "data").unionByName(asked)
                  .repartition("family").sortWithinPartitions("family", F.col("row").asc_nulls_first())
                  .mapInArrow(_answers, "row long, value double").groupBy("row").agg(F.sum("value").alias("more_score")))
    score = F.col("part_score") + F.coalesce("more_score", F.lit(0.0))
    end = words.where(F.col("code") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    known = F.col("hits") + F.coalesce("more_hits", F.lit(0)) + (1 if end else 0)
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(end + 0.5))
    return scored.drop("family", "data").join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * norm).alias("base_score"), score.alias("score"), (-score / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"))
