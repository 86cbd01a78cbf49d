"""Ranked documents against a plain loop over all of them."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleet_signals.llm import lexical_scan

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(t):
    return [m.translate(LOWER) for m in TERM.findall(t or "")]


def plain(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, t in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // max(length, 1)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(t) if c[w])
            if s > 0:
                scores.append((-s, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block,step", [(2_000_000, 4_000_000), (60, 40)])
def test_same_as_plain_loop(spark, monkeypatch, block, step):
    monkeypatch.setattr(lexical_scan, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_scan, "STEP_SCORES", step)
    rng = np.random.default_rng(3)
    words = ["Ab", "ab", "über", "Über", "x1", "a", "b", "the", "ñ", "日本", "cat", "cats", "É"]
    texts = [None, "", " ", "ab", "AB", "ab-ab_ab", "a\x00b", "cats" * 3000 + " cat", "the " * 20000 + "cat"]
    texts += [rng.choice([" ", "-", ", ", "\n"]).join(rng.choice(words, int(rng.integers(1, 30)))) for _ in range(150)]
    texts += texts[-5:]
    docs = list(enumerate(texts))
    items = [(1, "Cat the ÜBER über ab ab"), (2, "日本 É, x1"), (3, ""), (4, "absent words"), (5, "a b a b cats")]
    there = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, (6, None), (1, items[0][1])], "item_id long, text string")
    got = sorted(map(tuple, lexical_scan.rank_documents(there, asked, 20).collect()))
    assert got == plain(docs, items, 20)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, "ab")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert lexical_scan.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_scan.rank_documents(docs, items.where("false")).count() == 0
    assert [r.doc_id for r in lexical_scan.rank_documents(docs, items).collect()] == [1]
