"""Packing keeps every token once, leaves little room and uses the public tokenizer's ids."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fleet_signals.llm import packing


def test_every_token_once_and_little_room(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " ", "<|endoftext|> it's 42!\n\n  ünï", "one  <|endoftext|><|endoftext|>\n two", "word " * 9000, "word " * 1023, "x" * 5000]
    texts += ["the cat sat " * int(n) for n in rng.integers(1, 300, 400)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = packing.pack_documents(docs.repartition(2)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 and 0 < r.length <= 1024
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, t in enumerate(texts):
        pieces = sorted(by_doc[k], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for spans in by_sequence.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 1024
    assert sum(r.length for r in rows) / (1024 * len(by_sequence)) > 0.95


def test_tree_finds_the_tightest_room():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 64, 500)
    sequence, offset = packing.best_fit_decreasing(sizes, 64)
    rooms, want = [], []
    for k in np.argsort(-sizes, kind="stable"):
        fits = [r for r in rooms if r[0] >= sizes[k]]
        best = min(fits, key=lambda r: r[0]) if fits else [64]
        if not fits:
            rooms.append(best)
        want.append(64 - best[0])
        best[0] -= sizes[k]
    assert offset[np.argsort(-sizes, kind="stable")].tolist() == want and sequence.max() + 1 == len(rooms)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
