"""Byte model against the definition of context-tree weighting; word baseline against plain counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_signals.llm import context_tree, lm_scoring
from tests.llm import brute


def kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


def tree(seen, node, context, deepest):
    """Weighted log probability of one binary decision over (context, byte) pairs; contexts newest byte last."""
    here = [(c, b) for c, b in seen if c.endswith(context)]
    bits = [(b >> 7 - (node.bit_length() - 1)) & 1 for c, b in here if (256 | b) >> 8 - (node.bit_length() - 1) == node]
    own = kt(bits.count(0), bits.count(1))
    if len(context) == deepest or not here:
        return own
    longer = {c[-len(context) - 1:] for c, _ in here}
    split = sum(tree(here, node, c, deepest) for c in longer)
    return np.logaddexp(own, split) - math.log(2)


def test_model_is_context_tree_weighting():
    deepest, rng = 2, random.Random(3)
    data = bytes(deepest) + bytes(rng.choices(b"aab", k=60))
    seen = [(data[k - deepest:k], data[k]) for k in range(deepest, len(data))]
    codes = Counter(int.from_bytes(c + bytes([b]), "big") for c, b in seen)
    levels = whole_tree(codes, deepest)
    code = lambda context, byte: int.from_bytes(context + bytes([byte]), "big")
    for context in {c for c, _ in seen} | {b"zz", b"za", b"ab"}:
        every = np.array([code(context, b) for b in range(256)], np.uint64)
        assert (10.0 ** context_tree.log10_probability(levels, every)).sum() == pytest.approx(1, abs=1e-3)
    for context in {c for c, _ in seen}:
        for byte in b"ab":
            want = 0
            for k in range(8):
                node = (256 | byte) >> 8 - k
                want += tree([*seen, (context, byte)], node, b"", deepest) - tree(seen, node, b"", deepest)
            got = context_tree.log10_probability(levels, np.array([code(context, byte)], np.uint64))
            assert got[0] == pytest.approx(want / math.log(10), abs=1e-3)


def whole_tree(codes, deepest):
    """All levels at once from a count of each code."""
    leaves = context_tree.leaves(np.array(list(codes), np.uint64), np.array(list(codes.values())))
    return context_tree.descend(context_tree.climb(leaves, deepest, 0)[0], [])


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_GRAMS", 3000)
    monkeypatch.setattr(lm_scoring, "STEP", 500)
    rng = random.Random(5)
    common = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(common, k=1000)) for _ in range(60)] + ["Quartz jinx"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm_scoring.score_documents(docs.repartition(3), F.col("doc_id") % 4 != 3).collect()
    deepest = lm_scoring.DEPTH
    coded = [bytes(deepest) + b" ".join([*t.lower().encode().split(), b"\0"]) for t in texts]
    codes = [[int.from_bytes(t[k - deepest:k + 1], "big") for k in range(deepest, len(t))] for t in coded]
    levels = whole_tree(Counter(c for k, found in enumerate(codes) if k % 4 != 3 for c in found), deepest)
    assert len(rows) == len(texts)
    for r in rows:
        want = context_tree.log10_probability(levels, np.array(codes[r.doc_id], np.uint64)).sum()
        assert r.score == pytest.approx(want) and r.bits_per_byte == pytest.approx(-want / len(codes[r.doc_id]) * math.log2(10))


def test_frequent_codes_are_found_by_hash():
    rng = np.random.default_rng(2)
    codes = np.unique(rng.integers(0, 2**64, 5000, np.uint64))
    table = lm_scoring._table(codes[::2], np.arange(len(codes[::2]), dtype=float))
    owner = rng.integers(0, 7, len(codes))
    hits, logs, miss = lm_scoring._known(table, lm_scoring._index(table["code"]), codes, owner, 8)
    assert (miss == (np.arange(len(codes)) % 2 == 1)).all()
    assert (hits == np.bincount(owner[::2], minlength=8)).all()
    assert logs == pytest.approx(np.bincount(owner[::2], table["value"], 8))


def test_baseline_and_gain_over_it(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 5)
    rng = random.Random(4)
    verse = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)] * 3  # each word tells the next one
    texts = [None, "", " \n", "É é"] + [" ".join(verse[k % 40:k % 40 + 40]) for k in range(0, 420, 7)]
    docs = spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = lm_scoring.score_documents(docs.repartition(3), F.col("doc_id") % 5 != 1).collect()
    counts = Counter(w for k, t in enumerate(texts) if k % 5 != 1 for w in [*brute.tokens(t), None])
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    assert len(rows) == len(texts)
    for r in rows:
        w = [*brute.tokens(texts[r.doc_id]), None]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 != 1, len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10(counts[x] + 0.5) - norm for x in w))
        assert r.score < 0
    held = [r for r in rows if not r.learned and r.doc_id > 5]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = lm_scoring.score_documents(docs, F.lit(False)).first()
    assert row.n_known == 0 and row.score == pytest.approx(-4 * 8 * math.log10(2), rel=1e-4)
    assert lm_scoring.score_documents(docs.where("false"), F.lit(True)).count() == 0
