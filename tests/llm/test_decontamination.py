"""Matches of benchmark items against a comparison of all windows. All texts are made up."""

import random
from collections import Counter

from fleet_signals.llm import decontamination


def grams(text):
    w = (text or "").lower().split()
    return [tuple(w[k:k + 5]) for k in range(len(w) - 4)]


def plain(texts, items):
    found = {}
    for d, t in texts.items():
        g = grams(t)
        for i, item in items.items():
            want = grams(item)
            n = len(want)
            for s in range(len(g) if n else 0):
                window = g[s:s + n]
                common = sum((Counter(window) & Counter(want)).values())
                if 100 * common >= 80 * (len(window) + n - common):
                    found.setdefault(d, set()).add(i)
    return found


def test_same_as_all_windows(spark):
    rng = random.Random(7)
    vocabulary = [f"v{k}" for k in range(150)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = {k: " ".join(text(n)) for k, n in enumerate([3, 5, 6, 15, 15, 30, 30, 55, 80])}
    items[9], items[10] = " ".join(["again and"] * 12), None
    texts = {0: None, 1: "", 2: "v1 v2", 3: " ".join(text(3000))}
    for k in range(4, 120):
        passage = (items[k % 10] or "").split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
        if k % 7 == 0:
            passage = passage[:len(passage) * 2 // 3]
        texts[k] = "\n ".join([*text(rng.randint(0, 40)), *passage, *text(rng.randint(0, 40))]).upper()
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, n int").repartition(3)
    bench = spark.createDataFrame([(k, t, 1) for k, t in items.items()], "item_id long, text string, row int")
    got = {r.doc_id: set(r.item_ids) for r in decontamination.contaminated(docs, bench).collect()}
    want = plain(texts, items)
    assert got == want and len(want) > 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "A b c d e f"), (1, "A b c d e f")], "item_id long, text string")
    assert decontamination.contaminated(docs, bench.where("false")).count() == 0
    assert decontamination.contaminated(docs.where("false"), bench).count() == 0
    assert decontamination.contaminated(docs.union(docs), bench).collect()[0].similarity == 1
