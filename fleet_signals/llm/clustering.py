"""Centroid clustering of whole-number vectors by counting bits.

A vector of 64 whole numbers is stored by bit planes: one 64-bit word holds the same bit of all its
components. The dot product of two vectors is then a weighted sum of the bits that two planes share, and
distances are exact at any size of the numbers. Vectors stay where they are; from each round only the
bit counts of every cluster, a table of fixed size, are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_signals.session import materialize

#: Components of a vector, one for each bit of a word.
SIZE = 64
#: Bits that are unpacked at once while clusters are added up.
STEP_BITS = 8_000_000
LARGEST = 2**63 - 1


def planes(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 whole numbers (as doubles) in two's complement, one word for each of ``width`` bits."""
    out = np.empty((len(values), width), np.uint64)
    for p in range(width):
        bits = np.floor(np.ldexp(values, -p)) % 2 == 1
        out[:, p] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def packed(numbers: list[int], width: int) -> np.ndarray:
    """The same of one vector of Python's whole numbers."""
    return np.array([sum((n >> p & 1) << d for d, n in enumerate(numbers)) for p in range(width)], np.uint64)


def weight(p: int, width: int) -> int:
    """What a bit of plane ``p`` adds; the last plane holds the sign."""
    return -(1 << p) if p == width - 1 else 1 << p


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of rows of planes (rows or one vector in ``b``)."""
    width, b = a.shape[1], np.broadcast_to(b, a.shape)
    level = np.zeros((2 * width, len(a)), np.int64)
    for i in range(width):
        for j in range(width):
            if b[:, j].any():
                shared = np.bitwise_count(a[:, i] & b[:, j])
                if (i == width - 1) != (j == width - 1):
                    level[i + j] -= shared
                else:
                    level[i + j] += shared
    if 2 * width + 8 > 62:
        level = level.astype(object)  # Python's integers never overflow
    return sum(level[s] * (1 << s) for s in range(2 * width))


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of planes its nearest centroid (ties: the first) and the squared distance."""
    own, size = dot(rows, rows), dot(centroids, centroids)
    far = np.stack([own - 2 * dot(rows, c) + s for c, s in zip(centroids, size, strict=True)])
    cluster = np.argmin(far, axis=0)
    return cluster, far[cluster, np.arange(len(rows))]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _pack(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = planes(np.floor(_matrix(batch["vector"], float)), width).view(np.int64)
                rows = pa.FixedSizeListArray.from_arrays(words.ravel(), width).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], rows], ["vec_id", "planes"])
    return run


def _bit_counts(centroids: np.ndarray):
    """Per cluster, over a whole partition: how often each bit of each component is set (``place``: 64 *
    plane + component), and with place -1 how many vectors there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = centroids.shape[1]
        total = np.zeros((len(centroids), width * SIZE + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch["planes"], np.int64).view(np.uint64) if batch.num_rows else centroids[:0]
            for a in range(0, len(rows), max(1, STEP_BITS // (SIZE * width))):
                part = np.ascontiguousarray(rows[a:a + max(1, STEP_BITS // (SIZE * width))])
                cluster, _ = nearest(part, centroids)
                member = (np.arange(len(centroids))[:, None] == cluster).astype(np.float32)
                bits = np.unpackbits(part.view(np.uint8), axis=1, bitorder="little").astype(np.float32)
                total[:, 1:] += (member @ bits).astype(np.int64)
                total[:, 0] += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place - 1), pa.array(total[cluster, place])], ["cluster", "place", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, far = nearest(_matrix(batch["planes"], np.int64).view(np.uint64), centroids)
                far = np.minimum(far, LARGEST).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each vector of 64 numbers.

    Components become ``floor(scale * x)`` (``scale`` a power of two). The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``. A round assigns every vector to the nearest centroid,
    the smaller number on ties, and moves each centroid to the floor of its vectors' mean; one without
    vectors stays. ``distance`` is squared; the inertias add it up over the cluster and over all vectors.
    ``centroid`` lists the final one's components, joined by commas. Sums beyond 64 bits are given as the
    largest such number.

    Vectors that are null, of another size or hold a null, infinite or undefined number are left out.
    Repeated rows count each; fewer vectors than ``clusters`` give as many centroids; a missing id hashes
    as empty text. No vectors give no rows.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf"))
    whole = vectors.where((F.size(vector) == SIZE) & F.forall(vector, number)).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: x * scale).alias("vector"))
    widest = whole.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    width = int(np.ceil(widest or 0)).bit_length() + 1
    words = materialize(whole.mapInArrow(_pack(width), "vec_id long, planes array<long>"), "bit_planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = words.orderBy(order, "planes").limit(clusters).collect()
    centroids = np.array([r.planes for r in first], np.int64).reshape(-1, width).view(np.uint64)
    numbers = [[sum(weight(p, width) * (int(c[p]) >> d & 1) for p in range(width)) for d in range(SIZE)] for c in centroids]
    for _ in range(rounds if first else 0):
        counts = words.mapInArrow(_bit_counts(centroids), "cluster long, place long, total long")
        sums = {(r.cluster, r.place): r.total for r in counts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
        for c in range(len(numbers)):
            if n := sums.get((c, -1)):
                numbers[c] = [sum(weight(p, width) * sums.get((c, p * SIZE + d), 0) for p in range(width)) // n for d in range(SIZE)]
        centroids = np.stack([packed(c, width) for c in numbers])
    found = materialize(words.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    table = [(c, min(t, LARGEST), min(sum(inertia.values()), LARGEST), ",".join(map(str, numbers[c]))) for c, t in inertia.items()]
    about = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
