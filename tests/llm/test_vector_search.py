"""Nearest vectors against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_signals.llm import vector_search


@pytest.mark.parametrize("size,scale", [(40, 1.0), (3, 0.02), (20, 3e5)])
def test_same_as_all_products(spark, monkeypatch, size, scale):
    monkeypatch.setattr(vector_search, "CANDIDATES", 120)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(300, size)) * scale).tolist()
    vectors[7], vectors[8] = vectors[6], [1.0] * (size + 1)
    vectors[9], vectors[10], vectors[11], vectors[12] = None, [None] * size, [float("nan")] * size, [float("inf")] * size
    rows = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, score int")
    whole = vector_search.quantized(rows)
    got = vector_search.nearest(whole.where(F.col("vec_id") % 6 == 0), whole).collect()
    ints = {k: [int(np.floor(256 * x)) for x in v] for k, v in enumerate(vectors) if k not in (8, 9, 10, 11, 12)}
    want = []
    for q in range(0, 300, 6):
        if q in ints:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], v, strict=True)), k) for k, v in ints.items() if k != q)[:5]
            want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want


def test_few_or_no_vectors(spark):
    rows = vector_search.quantized(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in vector_search.nearest(rows.where("vec_id = 0"), rows).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.nearest(rows.where("false"), rows).count() == 0
