"""Packing of documents into training sequences of a fixed number of tokens.

A document longer than a sequence is first cut into full sequences. What remains is packed best
fit decreasing: from the longest piece down, each goes into the open sequence with the least
room that still suffices. A segment tree over the 1 to ``capacity`` tokens of room finds it.

Every task packs its own rows, in groups of ``GROUP`` pieces: such a group leaves next to no room,
and neither memory nor shuffles grow with the corpus.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.llm import text

#: Pieces that are packed together.
GROUP = 20_000
#: How the byte-level vocabulary splits a text before merging: English contractions, then letters,
#: digits or other signs with one leading blank, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from ``vocabulary``.tiktoken, a file of (base64 token, rank) lines, and
    the added tokens of ``vocabulary``.json."""
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{vocabulary}.json", encoding="utf-8") as whole:
        added = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={t: r for t, r in ranks.items() if r not in added.values()}, special_tokens=added)


class Room:
    """Open sequences by their remaining room, in a segment tree of one leaf per token of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, sequence


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset within it for each piece."""
    sequence, offset, room, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), Room(capacity), 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        found = room.take(size)
        if found is None:
            found, used = (capacity, used), used + 1
        sequence[k], offset[k] = found[1], capacity - found[0]
        if found[0] > size:
            room.add(found[0] - size, found[1])
    return sequence, offset


def _pack(vocabulary: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = partial(tokenizer(vocabulary).encode, allowed_special="all"), TaskContext.get().partitionId() << 33

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            doc, start, ids, total = zip(*pieces, strict=True)
            return pa.record_batch({
                "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(x) for x in ids], pa.int64()), "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                "doc_tokens": pa.array(total, pa.int64()), "sequence_id": pa.array(sequence + number), "offset": pa.array(offset)})

        def packed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            sequence, offset = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), capacity)
            yield rows(pieces, sequence, offset)
            number += int(sequence.max()) + 1

        rest: list[tuple] = []
        for batch in text.steps(batches):
            full = []
            for doc, body in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode(body or ""), end], "<u4")
                cut = len(ids) - len(ids) % capacity
                full += [(doc, k, ids[k:k + capacity], len(ids)) for k in range(0, cut, capacity)]
                if cut < len(ids):
                    rest.append((doc, cut, ids[cut:], len(ids)))
            if full:
                yield rows(full, np.arange(len(full)), np.zeros(len(full), np.int64))
                number += len(full)
            while len(rest) >= GROUP:
                yield from packed(rest[:GROUP])
                rest = rest[GROUP:]
        if rest:
            yield from packed(rest)
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Tokens are those of the vocabulary ``byte_bpe_50k`` in ``tokenizer_dir`` (by default the folder
    that TOKENIZER_DIR names), where the text of an added token is that token, then ``end``.
    ``ids`` holds the piece as little-endian 32-bit numbers, ``start`` its place in the document and
    ``offset`` its place in the sequence. A null or empty text is the end token alone. Rows that
    repeat are packed as often as they occur.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_pack(vocabulary, capacity, end), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
