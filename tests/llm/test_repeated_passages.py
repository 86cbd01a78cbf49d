"""Repeated passages against a plain search for every string."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_signals.llm import repeated_passages, run_index


def plain(texts, length):
    """Bytes of each text that a string covers which was seen before."""
    seen, out = set(), []
    for whole in texts:
        gone = np.zeros(len(whole), bool)
        for s in range(len(whole) - length + 1):
            string = whole[s:s + length]
            if string in seen:
                gone[s:s + length] = True
            seen.add(string)
        out.append(gone)
    return out


def test_index_finds_all_strings_seen_before():
    rng = np.random.default_rng(0)
    for _ in range(150):
        length = int(rng.integers(1, 12))
        texts = [rng.integers(0, rng.integers(1, 5), int(rng.integers(0, 60))).astype(np.uint8).tobytes() for _ in range(int(rng.integers(1, 12)))]
        texts.append(texts[0] + texts[-1])
        got = [np.zeros(len(t), bool) for t in texts]
        for n, start, count in zip(*run_index.occurred_before(texts, length), strict=True):
            got[n][start:start + count + length - 1] = True
        assert all(np.array_equal(a, b) for a, b in zip(got, plain(texts, length), strict=True))


@pytest.mark.parametrize("limits", [{}, {"SLICE": 300, "SEGMENTS": 40, "INDEX_BYTES": 2000}, {"FREQUENT": 3, "SHARE": 50, "SEGMENTS": 200}])
def test_same_as_plain_search(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    rng = np.random.default_rng(5)
    words = ["".join(map(chr, rng.integers(97, 123, int(rng.integers(2, 9))))) for _ in range(300)] + ["über", "日本語", "\x00", "😀"]
    sentence = lambda n: " ".join(rng.choice(words, n))
    shared = [sentence(40) for _ in range(3)]
    texts = [None, "", "short", "a" * 1000, "ab " * 300, "x" * 99, "x" * 100, "x" * 101, shared[0] * 3, shared[1][:99] + "!" + shared[1][99:]]
    for _ in range(60):
        texts.append(sentence(int(rng.integers(1, 60))) + (" " + shared[int(rng.integers(3))] + " ") * int(rng.integers(0, 2)) + sentence(int(rng.integers(1, 60))))
    for k in range(12, 40):
        texts.append(texts[k] if k % 2 else texts[k][:150] + "#" + texts[k][150:])
    order = rng.permutation(len(texts)).tolist()
    rows = [(i * 3, texts[t], "x") for i, t in enumerate(order)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5, "doc_id")
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    whole = [(t or "").encode() for _, t, _ in rows]
    for (i, _, _), data, gone in zip(rows, whole, plain(whole, 100), strict=True):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
        assert [(s.begin, s.end) for s in got[i].spans] == [tuple(e) for e in edge.tolist()]
        assert bytes(got[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_shared_and_missing_ids(spark):
    long = "one two three four five " * 4 + "six seven eight"
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (2, "z")], "doc_id long, text string")
    got = repeated_passages.drop_repeated_passages(rows).select("doc_id", F.octet_length("kept").alias("n")).collect()
    assert sorted((r.doc_id or 9, r.n) for r in got) == [(1, 0), (1, len(long)), (2, 1), (9, 0)]
    assert repeated_passages.drop_repeated_passages(rows.where("false")).collect() == []
