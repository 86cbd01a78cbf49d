"""Number of tokens of each document under a unigram vocabulary, without tokenizing every word anew.

The best segmentation of a word depends on its prefixes alone, so all distinct words of a step are
walked in the order of their trie: the forward scores of a shared prefix are computed once, and the
count at a word's last letter is kept for every later occurrence.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleet_signals.llm import text

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Stands for the white space before a word in the vocabulary's pieces.
BLANK = "▁"


class Vocabulary:
    """Pieces with log-probabilities; a letter outside of them costs one token for each byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.byte = min(scores.values(), default=0.0) - 1
        self.tails = {piece[k:] for piece in scores for k in range(len(piece))}

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """(word, tokens of its most probable segmentation; of several, of the shortest)."""
        scores, tails, before, best = self.scores, self.tails, "", [(0.0, 0)]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, tokens = best[end - 1]
                size = len(word[end - 1].encode())
                top = (score + size * self.byte, tokens - size)
                for begin in range(end - 1, -1, -1):
                    piece = word[begin:end]
                    if piece not in tails:
                        break
                    if piece in scores:
                        score, tokens = best[begin]
                        top = max(top, (score + scores[piece], tokens - 1))
                best.append(top)
            before = word
            yield word, -best[-1][1]


@lru_cache(1)
def vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a sentencepiece model. Pieces are listed by falling frequency, so their
    probabilities follow Zipf's law over the list."""
    model = SentencePieceProcessor(model_file=model_file)
    return Vocabulary({model.id_to_piece(k): -math.log(k + 1) for k in range(model.get_piece_size())
                       if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))})


def _count(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in text.steps(batches):
            found = [(t or b"").split() for t in batch["text"].cast(pa.large_binary()).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = {BLANK + w.decode(): w for w in set().union(*found) - known.keys()}
            known.update((new[w], n) for w, n in vocabulary(model_file).count(new))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(map(len, found), pa.int64()),
                                   "n_tokens": pa.array((sum(map(known.__getitem__, words)) for words in found), pa.int64())})
    return run


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text, ...).

    The pieces are those of ``piece_bpe_32k.model`` in ``tokenizer_dir`` (by default the folder that
    TOKENIZER_DIR names). A word takes in the white space before it. A null or blank text has none.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_count(model_file), "doc_id long, n_words long, n_tokens long")
