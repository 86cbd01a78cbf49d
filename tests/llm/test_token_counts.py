"""Counts against every possible segmentation, and near those of the vocabulary's own tokenizer."""

import itertools
import os

from sentencepiece import SentencePieceProcessor

from fleet_signals.llm import token_counts


def test_best_of_all_segmentations():
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "aba": -6.0, "ba": -4.0, "bb": -9.0}
    vocabulary = token_counts.Vocabulary(scores)
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abé", repeat=n)]

    def best(word):
        if not word:
            return 0.0, 0
        first = len(word[0].encode())
        ways = [(vocabulary.byte * first, -first, word[1:])] + [(s, -1, word[len(p):]) for p, s in scores.items() if word.startswith(p)]
        return max((s + best(rest)[0], n + best(rest)[1]) for s, n, rest in ways)

    assert dict(vocabulary.count(words)) == {w: -best(w)[1] for w in words}


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    texts = [None, "", " \n", "the the cat", "The quick brown fox jumps over the lazy dog, and then it rests under a tree.", "一" * 50, "x" * 20000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert [got[k][0] for k in range(7)] == [0, 0, 0, 3, 16, 1, 1] and [got[k][1] for k in range(4)] == [0, 0, 0, 3]
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert abs(got[4][1] - len(own.encode(texts[4]))) <= 2
    assert token_counts.count_tokens(docs.where("false")).count() == 0
