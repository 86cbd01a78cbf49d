"""Byte contexts and their numbers packed into binary columns, so that shuffles carry few bytes for each.

Codes of the context trees are *turned*: the latest byte of the context comes first, the next byte
last. In order, neighbours then share most of their bytes and take two or three bytes each once
compressed. A *family* holds all codes of many latest contexts; equal codes are in the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from fleet_signals.llm import text

#: Binary digits of a family's number. One task holds the distinct codes of one family at a time.
FAMILY_BITS = 10


def turned(code: np.ndarray) -> np.ndarray:
    swapped = code.byteswap()
    return swapped << np.uint64(8) | swapped >> np.uint64(56)


def turned_back(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(8) | code << np.uint64(56)).byteswap()


def latest(code: np.ndarray, size: int) -> np.ndarray:
    """The latest ``size`` bytes of the contexts of turned codes."""
    return code >> np.uint64(64 - 8 * size)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length; the first bytes of all numbers of a column, then their second bytes, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns))


def unpack(data: bytes, *types: type) -> list[np.ndarray]:
    whole = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    size = len(whole) // sum(widths)
    ends = np.cumsum(widths) * size
    return [np.ascontiguousarray(whole[end - width * size:end].reshape(width, size).T).view(t).ravel() for end, width, t in zip(ends, widths, types, strict=True)]


def by_family(code: np.ndarray, size: int, *columns: np.ndarray) -> pa.RecordBatch:
    """(family, data) of turned codes and their numbers; codes with the same latest ``size`` bytes share a family."""
    family = (text.mix(latest(code, size)) >> np.uint64(64 - FAMILY_BITS)).astype(np.uint16)
    order = np.argsort(family, kind="stable")
    found, begin = np.unique(family[order], return_index=True)
    columns = [c[order] for c in (code, *columns)]
    data = [pack(*(c[a:b] for c in columns)) for a, b in zip(begin, np.append(begin, len(code))[1:], strict=True)]
    return pa.record_batch({"family": found.astype(np.int32), "data": pa.array(data, pa.binary())})


def rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of each row, one row at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(batch[name][k].as_py() for name in names)


def summed(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The tables (code, numbers...) as one, in order of codes; the numbers of equal codes are added."""
    code, *numbers = map(np.concatenate, zip(*tables, strict=True))
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    return [code[first], *(np.add.reduceat(n[order], first) for n in numbers)]
