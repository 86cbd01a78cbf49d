"""Reading text tables, and words and shingles of whole texts as 64-bit codes.

A word is a maximal run of bytes other than the ASCII white space (space, tab to carriage return),
with A-Z lower-cased. Codes are computed on the Arrow buffers with NumPy; two different words or
shingles of one corpus share a code with a probability near 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_signals.session import ship_package

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)

#: Text bytes that one NumPy step takes at once: many where counts of a step are combined before they are
#: shuffled, few where a step holds several numbers for each byte.
STEP_BYTES, SMALL_STEP = 8_000_000, 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder. The Python workers can import this package from then on."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(batches: Iterator[pa.RecordBatch], step: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``step`` bytes of ``text``; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(size // step, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if b > a:
                    yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins (and the last ends). A null
    text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else LOWER[:0]
    return whole[at[0]:at[-1]], at - at[0]


def spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' lower-cased bytes; where each word begins in them, and its size; and for each text
    the index of its first word (with the total at the end)."""
    data, at = text_bytes(texts)
    low = LOWER[data]
    solid = np.concatenate([SOLID[low], [False]])
    inner = np.unique(at[:-1])
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[inner] = solid[inner]
    begin = np.flatnonzero(first)
    last = solid[:-1] & ~solid[1:]
    ends = np.unique(at[1:])
    ends = ends[ends > 0] - 1
    last[ends] = solid[ends]
    return low, begin, np.flatnonzero(last) + 1 - begin, np.searchsorted(begin, at)


def codes(low: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit code of each stretch of bytes, eight bytes at a time."""
    padded = np.concatenate([low, np.zeros(8, np.uint8)])
    wide = np.ndarray(len(low) + 1, np.uint64, padded, strides=(1,))
    code, left, rest, place = size.astype(np.uint64), size, np.arange(len(begin)), begin
    while len(rest):
        code[rest] = mix((code[rest] + np.uint64(0x9E3779B97F4A7C15)) ^ (wide[place] & KEEP[np.minimum(left, 8)]))
        more = left > 8
        rest, left, place = rest[more], left[more] - 8, place[more] + 8
    return code


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and for each text the index of its first word (with the total
    at the end)."""
    low, begin, size, at = spans(texts)
    return codes(low, begin, size), at


def shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of codes of ``n``-word shingles of each text; of all its words if it has
    fewer; empty if it has none."""
    code, at = words(texts)
    run = code.copy()
    for k in range(1, n):
        run = mix(run[:-1]) + code[k:] if len(run) > 1 else run[:0]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(run[a:b - n + 1])
        elif b > a:
            whole = code[a:a + 1]
            for k in range(a + 1, b):
                whole = mix(whole) + code[k:k + 1]
            yield whole
        else:
            yield code[:0]


#: Ids that may be sent to all executors; beyond, a join on them shuffles.
BROADCAST_IDS = 2_000_000


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the doc_ids of ``ids``, a table that
    has been written. Few ids go to the documents; documents meet many ids in a shuffle."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)
