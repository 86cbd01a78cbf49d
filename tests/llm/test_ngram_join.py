"""The shingle join against a comparison of all pairs. All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleet_signals.llm import ngram_join, text
from tests.llm import brute


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=50))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "É a b", "é a b", "x" * 9000]
    for size in (4, 9, 12, 25, 60, 200):
        for _ in range(4):
            base = rng.choices(vocabulary, k=size)
            texts.append(" ".join(base) + rng.choice(["", " " + shared]))
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 25)):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(rng.choice([" ", "\n"]).join(copy).upper())
    base = rng.choices(vocabulary, k=3000)
    texts += [" ".join(base), " ".join(base[:2900] + vocabulary[:90])]
    rng.shuffle(texts)
    return {3 * k + 1: t for k, t in enumerate(texts)}


@pytest.mark.parametrize("words,percent,group", [(3, 90, 1000), (5, 80, 1000), (3, 70, 2)])
def test_same_components_as_all_pairs(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr(ngram_join, "GROUP", group)
    if group == 2:  # every part counts as frequent
        monkeypatch.setattr(ngram_join, "SAMPLED", 1)
        monkeypatch.setattr(ngram_join, "FREQUENT_LEAST", 1)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in ngram_join.jaccard_components(docs.repartition(3), words, percent).collect()}
    want = brute.components(texts, words, percent)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(brute.shingle_set(t, words)) for i, t in texts.items()}
    assert len(set(want.values())) < len(want) - 40


def test_only_documents_with_a_near_one_are_searched(spark, monkeypatch):
    """Unrelated texts that share a phrase have equal parts, but their whole sets stay where they are."""
    searched, write = [], ngram_join.materialize

    def spy(df, name):
        written = write(df, name)
        if name == "searched":
            searched.extend(r.doc_id for r in written.collect())
        return written

    monkeypatch.setattr(ngram_join, "materialize", spy)
    rng = random.Random(7)
    phrase = [f"p{k}" for k in range(150)]
    texts = {i: " ".join(phrase + [f"w{rng.randrange(10**6)}" for _ in range(150)]) for i in range(40)}
    texts[40] = texts[3] + " more"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.jaccard_components(docs, 5, 80).collect()}
    assert got == {i: i for i in range(40)} | {40: 3}
    assert set(searched) == {3, 40}


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_parity_bits_lose_no_link(percent):
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 2, 30, 250, 260, 520, 1500):
        base = np.unique(rng.integers(0, 2**63, size, np.uint64))
        sets += [np.unique(np.concatenate([base[cut:], rng.integers(0, 2**63, more, np.uint64)]))
                 for cut in (0, size // 20, size // 6) for more in (0, size // 20, 2 * size)]
    sets = [s for s in sets if len(s)]
    linked = [any(a is not b and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for b in sets) for a in sets]
    size, bits = np.array([len(s) for s in sets]), [ngram_join.parity_bits(s) for s in sets]
    found = ngram_join.near(size, bits, np.ones(len(sets), bool), percent)
    assert found[linked].all()
    assert not ngram_join.near(size, bits, np.zeros(len(sets), bool), percent).any()


def test_a_large_group_of_near_copies_is_searched_once(monkeypatch):
    """Sets of a connected majority need not ask, while the others still find their links to it."""
    merges, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda *args, **named: merges.append(1) or unique(*args, **named))
    base = np.arange(100, dtype=np.uint64)
    sets = [np.delete(base, k % 5) for k in range(200)] + [base[:91], base[:50]]
    everyone = np.ones(len(sets), bool)
    group = ngram_join.search(sets, everyone, 90)
    assert len(set(group[:201])) == 1 and group[201] != group[0]
    assert len(merges) < 10
    # A set that does not ask itself is still found by the majority.
    group = ngram_join.search(sets, np.arange(len(sets)) != 200, 90)
    assert len(set(group[:201])) == 1


def test_empty_table_repeated_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_join.jaccard_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (1, "A b c d"), (None, None)]
    got = ngram_join.jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2, 2, 1), (2, 2, 1), (None, 2, None), (1, 2, 1), (None, 0, None)], key=str)


def test_words_match_plain_splitting():
    texts = ["a", None, "", "  b c\x0bDEF\x1f", "\n", "longer-than-eight-bytes x", "ünï code\x85", "a"]
    code, at = text.words(pa.array(texts))
    plain = [brute.tokens(t) for t in texts]
    assert np.diff(at).tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert {(a == b) == (x == y) for a, x in zip(code, flat) for b, y in zip(code, flat)} == {True}
