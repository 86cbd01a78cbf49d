"""Clusters against plain arithmetic with Python's whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from fleet_signals.llm import clustering


def plain(vectors, clusters, rounds, scale):
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    place = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(place(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    found = [(i, *place(v)[::-1]) for i, v in rows]
    total = lambda part: min(sum(min(d, 2**63 - 1) for _, _, d in part), 2**63 - 1)
    return sorted((i, n, min(d, 2**63 - 1), total([f for f in found if f[1] == n]), total(found), ",".join(map(str, centroids[n]))) for i, n, d in found)


@pytest.mark.parametrize("size,count", [(0.3, 400), (5000.0, 150), (1e12, 60), (1.0, 5)])
def test_same_as_plain_arithmetic(spark, size, count):
    rng = np.random.default_rng(count)
    vectors = [(k, (rng.normal(size=64) * size).tolist()) for k in range(count)]
    vectors[1] = (1, vectors[0][1])
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [float("inf")] * 64), (904, [None] * 64), (905, [])]
    rows = spark.createDataFrame([(i, v, 7) for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = sorted(map(tuple, clustering.cluster_vectors(rows, clusters=8).collect()))
    assert got == plain(vectors, 8, 3, 64)


def test_equal_and_no_vectors(spark):
    rows = spark.createDataFrame([(k, [0.5] * 64) for k in (1, 2, 2)], "vec_id long, embedding array<float>")
    assert {(r.cluster, r.distance, r.inertia) for r in clustering.cluster_vectors(rows).collect()} == {(0, 0, 0)}
    assert clustering.cluster_vectors(rows.where("vec_id = 9")).collect() == []
