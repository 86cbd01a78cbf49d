"""Removing passages that occurred before, byte for byte, anywhere in a corpus.

Every 100-byte string has an anchor: its 24 bytes with the smallest hash. Neighbouring strings mostly share
theirs, so a text falls into segments of one anchor each, and equal strings always meet under the same
anchor. Segments that repeat as a whole keep one representative; representatives with the same anchor but
different text meet in run-length indexes (``run_index``), which mark the strings among them that started
earlier. Only segments whose anchor repeats ever leave their document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_signals.llm import run_index, text
from fleet_signals.session import materialize

LENGTH, GRAM = 100, 24
#: Bytes whose anchors are found at once; segments compared within a task before they are shuffled; bytes
#: in one index, unless a single anchor has more.
SLICE, SEGMENTS, INDEX_BYTES = 1 << 20, 1_000_000, 1_000_000
#: An anchor is frequent if it has this many segments and at least one in SHARE of all; strings under it
#: meet by their own hash, spread over all tasks. So at most SHARE anchors are frequent.
FREQUENT, SHARE = 10_000, 2_000

PLACE = "doc long, twin int, start long, count long"


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each LENGTH-byte string the place of its anchor, the first on ties; and hashes of all places."""
    size = len(data) - GRAM + 1
    wide = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    code = text.mix(sum(wide[k:k + size] * np.uint64(m) for k, m in ((0, 0x9E3779B97F4A7C15), (8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9))))
    low = np.uint64((1 << 24) - 1)
    least, reach, window = code & ~low | np.arange(size, dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * reach <= window:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if window > reach:
        least = np.minimum(least[:reach - window], least[window - reach:])
    return (least & low).astype(np.int64), code


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, count, anchor): stretches of starts of LENGTH-byte strings with a common anchor. No string
    reaches from one text (they begin at ``at``) into the next."""
    parts = []
    inside = np.ones(len(data), bool)
    for end, size in zip(at[1:].tolist(), np.diff(at).tolist(), strict=True):
        inside[end - min(size, LENGTH - 1):end] = False
    for a in range(0, len(data) - LENGTH + 1, SLICE):
        place, code = _anchors(data[a:a + SLICE + LENGTH - 1])
        place[~inside[a:a + len(place)]] = -1
        begin = np.flatnonzero(np.diff(place, prepend=-2))
        count = np.diff(begin, append=len(place))
        keep = place[begin] >= 0
        parts.append((begin[keep] + a, count[keep], code[place[begin[keep]]]))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (at[:0], at[:0], at[:0].astype(np.uint64))


def _frequent_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, count) of the anchors that are frequent among the segments of a part of a task; anchor
    null: all segments."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        anchor, count = np.unique(np.concatenate(held), return_counts=True)
        often = count * 2 * SHARE >= size
        return pa.RecordBatch.from_arrays([pa.array([*anchor[often].view(np.int64).tolist(), None], pa.int64()), pa.array([*count[often].tolist(), size], pa.int64())], ["anchor", "count"])
    for batch in text.steps(batches, text.SMALL_STEP):
        held.append(segments(*text.text_bytes(batch["text"]))[2])
        size += len(held[-1])
        if size >= SEGMENTS:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def frequent_anchors(docs: DataFrame) -> np.ndarray:
    found = docs.select("text").mapInArrow(_frequent_in_part, "anchor long, count long").groupBy("anchor").agg(F.sum("count").alias("count"))
    found = materialize(found, "frequent_anchors")
    total = found.where("anchor IS NULL").first()
    least = max(FREQUENT, total["count"] / SHARE) if total else 0
    often = found.where(F.col("anchor").isNotNull() & (F.col("count") * 2 >= least)).collect()
    return np.sort(np.array([r.anchor for r in often], np.int64).view(np.uint64))


def _first_here(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows (doc, twin, start, count, anchor, content) that are the first of their anchor and content, and
    the others."""
    doc, twin, start, _, anchor, content = rows
    order = np.lexsort((start, twin, doc, content, anchor))
    same = np.concatenate([[False], (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0)])
    return order[~same], order[same]


def _representatives(frequent: np.ndarray):
    """Segments by anchor and content, one for all equal ones of a part of a task. The others occurred
    before; joined to stretches, they come with ``known``."""
    columns = ["doc", "twin", "start", "count", "anchor", "content", "known"]

    def flushed(held: list[list[np.ndarray]], rare: list[bytes]) -> Iterator[pa.RecordBatch]:
        *rows, place = [np.concatenate(x) for x in zip(*held, strict=True)]
        first, again = _first_here(rows)
        known = [[c[again] for c in rows[:4]]]
        often = np.isin(rows[4][first], frequent)
        out = [c[first[~often]] for c in rows]
        if often.any():  # one row for each string, under its own hash
            data = np.frombuffer(b"".join(rare), np.uint8)
            source = first[often]
            count = rows[3][source]
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(place[source], count) + inner
            code = text.codes(data, begin, np.full(len(begin), LENGTH))
            single = [np.repeat(rows[0][source], count), np.repeat(rows[1][source], count), np.repeat(rows[2][source], count) + inner, np.ones(len(begin), np.int64), code, code]
            first, again = _first_here(single)
            known.append([c[again] for c in single[:4]])
            out = [np.concatenate([a, b[first]]) for a, b in zip(out, single, strict=True)]
        doc, twin, start, count = (np.concatenate(x) for x in zip(*known, strict=True))
        order = np.lexsort((start, twin, doc))
        doc, twin, start, count = doc[order], twin[order], start[order], count[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (start[1:] != start[:-1] + count[:-1])
        head = np.flatnonzero(new)
        stretch = [doc[head], twin[head], start[head], np.add.reduceat(count, head) if len(head) else count]
        spread = text.mix((stretch[0] * 31 + stretch[2]).astype(np.uint64))
        for part, flag in ((out, False), ([*stretch, spread, spread], True)):
            arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in part]
            arrays[1] = arrays[1].cast(pa.int32())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(np.full(len(part[0]), flag))], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rare, size, length = [], [], 0, 0
        for batch in text.steps(batches, text.SMALL_STEP):
            data, at = text.text_bytes(batch["text"])
            begin, count, anchor = segments(data, at)
            row = np.searchsorted(at, begin, "right") - 1
            ids = [batch[c].to_numpy()[row].astype(np.int64) for c in ("doc", "twin")]
            held.append([*ids, begin - at[row], count, anchor, text.codes(data, begin, count + LENGTH - 1), begin + length])
            if len(frequent):
                rare.append(data.tobytes())
                length += len(data)
            size += len(begin)
            if size >= SEGMENTS:
                yield from flushed(held, rare)
                held, rare, size, length = [], [], 0, 0
        if held:
            yield from flushed(held, rare)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the segments that need an index."""
    for batch in text.steps(batches, text.SMALL_STEP):
        data, at = text.text_bytes(batch["text"])
        pieces = batch["pieces"]
        row = np.repeat(np.arange(batch.num_rows), np.diff(pieces.offsets.to_numpy()))
        start, count, anchor = (pieces.flatten().field(k) for k in range(3))
        begin = (at[row] + start.to_numpy()).tolist()
        whole = data.tobytes()
        cut = pa.array([whole[b:b + c + LENGTH - 1] for b, c in zip(begin, count.to_pylist(), strict=True)], pa.binary())
        for a in range(0, len(cut), 10_000):
            part = slice(a, a + 10_000)
            yield pa.RecordBatch.from_arrays([batch["doc"].take(row[part]), batch["twin"].take(row[part]), start[part], anchor[part], cut[part]], ["doc", "twin", "start", "anchor", "piece"])


def _marked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(rows).sort_by([("doc", "ascending"), ("twin", "ascending"), ("start", "ascending")])
    piece, start, count = run_index.occurred_before(table["piece"].to_pylist(), LENGTH)
    found = [table[c].to_numpy()[piece] for c in ("doc", "twin", "start")]
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1], pa.int32()), pa.array(found[2] + start), pa.array(count)], ["doc", "twin", "start", "count"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occurred before, from rows sorted by anchor; an anchor's rows share an index."""
    held, size = [], 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), batch.num_rows]
        length = np.concatenate([[0], np.cumsum(pc.binary_length(batch["piece"]).to_numpy())])
        done = 0
        for cut in cuts[:-1]:
            new = cut > 0 or not held or held[-1]["anchor"][-1].as_py() != anchor[0]
            if new and size + length[cut] - length[done] >= INDEX_BYTES:
                if cut > done:
                    held.append(batch.slice(done, cut - done))
                yield _marked(held)
                held, size, done = [], 0, cut
        if batch.num_rows > done:
            held.append(batch.slice(done))
            size += length[-1] - length[done]
    if held:
        yield _marked(held)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains of each text, and the spans that go."""
    for batch in text.steps(batches, text.SMALL_STEP):
        spans, kept = [], []
        for whole, marks in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["marks"].to_pylist(), strict=True):
            cut, rest, last = [], [], 0
            for mark in sorted(marks or [], key=lambda m: m["start"]):
                begin, end = mark["start"], mark["start"] + mark["count"] + LENGTH - 1
                if cut and begin <= cut[-1]["end"]:
                    cut[-1]["end"] = max(end, cut[-1]["end"])
                else:
                    cut.append({"begin": begin, "end": end})
            for span in cut:
                rest.append(whole[last:span["begin"]])
                last = span["end"]
            spans.append(cut)
            kept.append(b"".join([*rest, (whole or b"")[last:]]))
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, twin, text): a missing doc_id counts as the largest; rows that share one are told apart
    by ``twin``, in the order of their texts."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.lit(0).alias("twin"), "text")
    shared = docs.groupBy("doc").count().where("count > 1").select("doc")
    if shared.isEmpty():
        return docs
    number = F.row_number().over(Window.partitionBy("doc").orderBy("text"))
    return materialize(docs.join(shared, "doc", "left_anti").select(docs.columns).union(
        docs.join(shared, "doc", "left_semi").withColumn("twin", number).select(docs.columns)), "numbered")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, kept) of each row of ``docs`` (doc_id, text): the byte spans covered by a 100-byte string
    that also starts earlier in the corpus, and the bytes that remain.

    Earlier means in a document with a smaller doc_id, or before in the same one. Overlapping occurrences
    count. Texts are compared as UTF-8; a cut may fall within a character. Null texts are empty; texts below
    100 bytes keep all. Rows that share a doc_id follow each other in the order of their texts, a missing
    doc_id comes last. No rows give no rows.
    """
    docs = _numbered(docs)
    rows = docs.select("doc", "twin", "text")
    cut = rows.mapInArrow(_representatives(frequent_anchors(docs)), f"{PLACE}, anchor long, content long, known boolean")
    equal, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = cut.repartition("anchor").withColumn("known", F.col("known") | (F.row_number().over(equal.orderBy("doc", "twin", "start")) > 1))
    differ: Column = F.min("content").over(near) < F.max("content").over(near)
    met = materialize(found.withColumn("differ", differ).where("known OR differ").drop("content", "differ"), "repeated_segments")
    pieces = met.where("NOT known").groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("pieces"))
    texts = rows.join(pieces, ["doc", "twin"]).mapInArrow(_cut, "doc long, twin int, start long, anchor long, piece binary")
    marks = materialize(texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index, PLACE), "repeated_strings")
    marks = marks.union(met.where("known").select(marks.columns)).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "count")).alias("marks"))
    return docs.join(marks, ["doc", "twin"], "left").select("doc_id", "text", "marks").mapInArrow(
        _keep, "doc_id long, spans array<struct<begin: long, end: long>>, kept binary")
