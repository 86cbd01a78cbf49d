"""A run-length index of texts: which 100-byte strings occurred before.

The Burrows-Wheeler transform of repetitive texts has few runs. Only the ends of its runs are sampled:
where the text goes on from there, which place precedes it in sorted order, and how long both agree.
Matching statistics of every other place follow while the texts are streamed from left to right, since
a match that starts one byte later is one byte shorter.
"""

from __future__ import annotations

import numpy as np

#: Symbols of 9 bits (a byte plus one; 0 ends a text) in the first sorting key.
FIRST = 4


def _sort(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their keys, then by place; and the rank of each place's key from 1 on."""
    bits = len(key).bit_length()
    if int(key.max()).bit_length() + bits < 64:  # sorting numbers is far faster than sorting places by them
        order = np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)
    else:
        order = np.argsort(key, kind="stable")
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
    return order, rank


def _sorted_places(symbols: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places in the order of what follows them up to the end of their text, then by place."""
    size, place = len(symbols), np.arange(len(symbols))
    padded = np.concatenate([symbols, np.zeros(FIRST, np.int64)])
    key, alive = np.zeros(size, np.int64), np.ones(size, bool)
    for k in range(FIRST):
        symbol = padded[k:k + size] * alive
        alive &= symbol > 0
        key = key << 9 | symbol
    (order, rank), reach, longest = _sort(key), FIRST, (end - place).max()
    while reach <= longest and rank[order[-1]] < size:
        later = np.where(place + reach <= end, rank[np.minimum(place + reach, size - 1)], 0)
        (order, rank), reach = _sort(rank << size.bit_length() | later), 2 * reach
    return order


def _agree(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols places ``a`` and ``b`` have in common before a text ends."""
    length, rest = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(rest):
        x, y = symbols[a[rest] + length[rest]], symbols[b[rest] + length[rest]]
        rest = rest[(x == y) & (x > 0)]
        length[rest] += 1
    return length


def samples(symbols: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index: places at the beginning of runs of the transform, the places before them in sorted
    order (-1 for none), and how long the two agree."""
    order = _sorted_places(symbols, end)
    before = np.concatenate([[0], symbols[:-1]])[order]
    head = np.flatnonzero((before == 0) | (np.diff(before, prepend=-1) != 0))
    place, previous = order[head], np.where(head > 0, order[head - 1], -1)
    length = np.zeros(len(head), np.int64)
    length[head > 0] = _agree(symbols, place[head > 0], previous[head > 0])
    return place, previous, length


def occurred_before(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, count): maximal runs of starts of ``length``-byte strings that also start earlier, in
    an earlier text or earlier in the same one."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.zeros(at[-1], np.int64)
    inner = np.ones(at[-1], bool)
    inner[at[1:] - 1] = False
    symbols[inner] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    sample, previous, agree = samples(symbols, np.repeat(at[1:] - 1, sizes))
    place = np.arange(at[-1])
    link, match = np.full(at[-1], -1), np.zeros(at[-1], np.int64)
    link[sample], match[sample] = previous, agree
    last = np.zeros(at[-1], np.int64)
    last[sample] = sample
    last = np.maximum.accumulate(last)
    past = place - last
    root = np.where(match[last] - past >= length, link[last] + past, place)
    while not np.array_equal(root, further := root[root]):
        root = further
    first = place.copy()
    np.minimum.at(first, root, place)
    known = np.concatenate([[False], first[root] < place, [False]])
    begin, stop = np.flatnonzero(known[1:] & ~known[:-1]), np.flatnonzero(~known[1:] & known[:-1])
    text = np.searchsorted(at, begin, "right") - 1
    return text, begin - at[text], stop - begin
