"""Toxicity on made-up sentences: held-out accuracy, gaps and inserted characters."""

import random

import numpy as np

from fleet_signals.llm import toxicity

# made up for the test
INSULTS = ["blorgface", "snivelard", "krunkhead"]


def corpus(n, seed, insults=INSULTS):
    rng = random.Random(seed)
    parts = ["ta", "re", "mo", "li", "sen", "for", "win", "du"]
    texts = []
    for k in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        if k % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append((k, " ".join(words), int(k % 4 == 0)))
    return texts


def test_held_out_and_disguised_words(spark):
    rows = corpus(600, 1)
    disguised = ["you Blorg*face", "such a sni.vel.ard, really", "b l o r g f a c e", "krunk-head!!", "kruunkheaad"]
    clean = [None, "", " ", "ta re mo li", "a b c d e", "mimimimimimi", "x" * 5000, "1 2 3 4"]
    test = corpus(200, 2)
    texts = [(k, t) for k, t, _ in rows] + [(1000 + k, t) for k, t, _ in test]
    texts += [(2000 + k, t) for k, t in enumerate(disguised)] + [(3000 + k, t) for k, t in enumerate(clean)]
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, toxic string").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[1000 + k] >= 0.5) == bool(y) for k, _, y in test]) > 0.98
    assert [t for k, t in enumerate(disguised) if score[2000 + k] < 0.5] == []
    assert [t for k, t in enumerate(clean) if score[3000 + k] >= 0.5] == []


def test_margin_is_the_kernel_expansion():
    words = [b"mimimi", b"blorgface", b"id*iot", b"ab", "größe".encode()]
    table = np.random.default_rng(1).normal(size=64**3)

    def vector(w):
        letters, found = toxicity.LETTER[np.frombuffer(w, np.uint8)], np.zeros(64**3)
        for i in range(len(w)):
            for k in range(i + 2, min(len(w), i + toxicity.REACH + 1)):
                for j in range(i + 1, k):
                    if letters[i] * letters[j] * letters[k]:
                        found[(letters[i] * 64 + letters[j]) * 64 + letters[k]] += toxicity.DECAY ** (k - i + 1)
        return found / max(1e-9, np.sqrt((found**2).sum()))

    got = toxicity.margins(table, 5.0, *toxicity._joined(words))
    assert np.allclose(got, [max(toxicity.FLOOR, 5 + vector(w) @ table) for w in words])


def test_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0
