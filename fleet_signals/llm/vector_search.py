"""Exact nearest vectors by inner product, without computing most products in full.

Queries and candidates are cut into blocks that meet in a grid of groups of bounded size. In a group,
vectors lie by dimension. Products grow by a block of dimensions at a time. What the other dimensions can
still add is at most the product of the vectors' remaining lengths, so candidates that cannot reach the
k-th best any more are left out of the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a group: candidates, queries; queries that are compared at once; dimensions of a step.
CANDIDATES, QUERIES, AT_ONCE, DIMENSIONS = 50_000, 2_000, 64, 16


def best(queries: np.ndarray, rows: np.ndarray, own: list[np.ndarray], ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of its k best rows and their products; ties go to the smaller id.

    ``own`` has the places that a query leaves out.
    """
    exact = max(1.0, float(np.abs(queries).max(initial=0))) * max(1.0, float(np.abs(rows).max(initial=0))) * queries.shape[1] < 2**52
    kind = np.float64 if exact else object  # Python's integers never round
    steps = range(0, queries.shape[1], DIMENSIONS)
    columns = [np.ascontiguousarray(rows[:, d:d + DIMENSIONS].T).astype(kind) for d in steps]
    rest = lambda x: np.sqrt(np.cumsum((x[:, ::-1].astype(float) ** 2), 1))[:, ::-1]
    row_rest, query_rest = rest(rows), rest(queries)
    out = []
    for a in range(0, len(queries), AT_ONCE):
        part = queries[a:a + AT_ONCE].astype(kind)
        first = part[:, :DIMENSIONS] @ columns[0]
        for q in range(len(part)):
            alive = np.setdiff1d(np.arange(len(rows)), own[a + q])
            total = first[q, alive]
            for n, d in enumerate(steps):
                if n:
                    total = total + part[q, d:d + DIMENSIONS] @ columns[n][:, alive]
                if d + DIMENSIONS < queries.shape[1] and len(alive) > k:
                    more = row_rest[alive, d + DIMENSIONS] * query_rest[a + q, d + DIMENSIONS] * (1 + 1e-9)
                    sure = (total - more).astype(float)
                    keep = total + more >= np.partition(sure, len(sure) - k)[len(sure) - k]
                    alive, total = alive[keep], total[keep]
            order = np.lexsort((ids[alive], -total))[:k] if exact else np.array(sorted(range(len(alive)), key=lambda i: (-total[i], ids[alive[i]]))[:k], int)
            out.append((alive[order], np.clip(total[order], -2**63, 2**63 - 1).astype(np.int64) if not exact else total[order].astype(np.int64)))
    return out


def _group(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not queries.num_rows or not rows.num_rows:
            return empty
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        asked, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        own = [order[a:b] for a, b in zip(np.searchsorted(ids[order], asked), np.searchsorted(ids[order], asked, "right"), strict=True)]
        found = best(matrix(queries), matrix(rows), own, ids, k)
        return pa.table({"query_id": np.repeat(asked, [len(p) for p, _ in found]), "vec_id": ids[np.concatenate([p for p, _ in found])], "score": np.concatenate([s for _, s in found])})
    return run


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with whole numbers ``floor(scale * x)`` of ``embedding``. Vectors that are null,
    empty or hold a null, infinite or undefined number are left out, and so are rows without an id."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    real = F.col("vec_id").isNotNull() & (F.size(vector) > 0) & F.forall(vector, number)
    return vectors.where(real).select(F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * scale)).cast("array<long>").alias("vector"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product for each
    of ``queries`` (both vec_id, vector of whole numbers), fewer if there are fewer.

    Rows with the query's own id don't count; nor do vectors of another length. Ties go to the smaller id.
    A product beyond 64 bits is compared in full, but reported as the largest or smallest such number.
    """
    queries = queries.dropDuplicates(["vec_id"])
    grid = [max(1, -(-rows.count() // size)) for rows, size in ((vectors, CANDIDATES), (queries, QUERIES))]
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("size"), block(grid[1], 1).alias("q")).withColumn("v", every(grid[0]))
    there = vectors.select("vec_id", "vector", F.size("vector").alias("size"), block(grid[0], 2).alias("v")).withColumn("q", every(grid[1]))
    keys = ("size", "q", "v")
    found = asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(_group(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
