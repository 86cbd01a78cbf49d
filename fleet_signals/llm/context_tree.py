"""Context-tree weighting over bytes: the probability of a byte after others, from counts.

A byte is eight binary decisions, each with a context tree of its own over the preceding bytes.
Every node of such a tree has a Krichevsky-Trofimov estimate; the weighted probability of a node
is the mean of its own estimate and the product of its children's. With the counts fixed, each
context has a fixed distribution of the next byte. A context that was never seen has that of the
longest part of it, up to its last byte, that was.

A *code* is a number whose lowest byte is the next byte and whose other bytes are its context,
the latest one lowest. A *key* has the number of a decision, 1 to 255, in place of the next byte.
Only decisions that occur are stored. Trees grow from their leaves to the root (``climb``) and get
their probabilities from the root to the leaves (``descend``), so parts below some depth can be
computed apart from each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers (Stirling's series from 8 on)."""
    low = np.log(np.prod([x + k for k in range(8)], axis=0))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x - low


#: Logarithms of the gamma function for the numbers that most counts need, by what is added to the count.
SMALL = {plus: log_gamma(np.arange(4096) + plus) for plus in (0.5, 1.0)}


def log_gamma_of_count(count: np.ndarray, plus: float) -> np.ndarray:
    """``log_gamma(count + plus)``, looked up for small counts."""
    table = SMALL[plus]
    found = table[np.minimum(count, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(count >= len(table))
    found[large] = log_gamma(count[large] + plus)
    return found


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of any order of these bits."""
    return log_gamma_of_count(zeros, 0.5) + log_gamma_of_count(ones, 0.5) - log_gamma_of_count(zeros + ones, 1.0) - np.log(np.pi)


def shorter(code: np.ndarray, depth: int) -> np.ndarray:
    """The codes or keys with the latest ``depth`` bytes of their contexts."""
    return code & np.uint64((1 << 8 * (depth + 1)) - 1)


def decision(code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the decision on bit ``k`` of the next byte, and that bit."""
    byte = code & np.uint64(255)
    return code - byte | (byte | np.uint64(256)) >> np.uint64(8 - k), byte >> np.uint64(7 - k) & np.uint64(1)


@dataclass(frozen=True)
class Counts:
    """Bits seen at each key of one depth, and the log probability of them that the longer contexts give."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray | None = None

    def summed(self, key: np.ndarray, split: np.ndarray | None) -> Counts:
        """These counts with the new keys, equal ones as one."""
        found, row = np.unique(key, return_inverse=True)
        total = lambda x: np.bincount(row, x, len(found)).astype(float)
        return Counts(found, total(self.zeros), total(self.ones), None if split is None else total(split))


@dataclass(frozen=True)
class Level:
    """Of each key of one depth: the probability of a 1 if no longer context was seen; else the part
    of it that is settled so far and the weight left for longer contexts."""

    key: np.ndarray
    stop: np.ndarray
    settled: np.ndarray
    left: np.ndarray


def leaves(code: np.ndarray, count: np.ndarray) -> Counts:
    """The deepest level of the trees from how often each code occurs."""
    keys, bits = map(np.concatenate, zip(*[decision(code, k) for k in range(8)], strict=True))
    count = np.tile(count.astype(float), 8)
    return Counts(keys, np.where(bits == 0, count, 0), np.where(bits == 1, count, 0)).summed(keys, None)


def climb(counts: Counts, deepest: int, last: int) -> tuple[list[Counts], Counts]:
    """The levels from ``deepest`` up to ``last``, and what they add to the one above."""
    levels = []
    for depth in range(deepest, last - 1, -1):
        levels.append(counts)
        own = log_kt(counts.zeros, counts.ones)
        mixed = own if counts.split is None else np.logaddexp(own, counts.split) - np.log(2)
        counts = counts.summed(shorter(counts.key, depth - 1), mixed)
    return levels, counts


def descend(levels: list[Counts], above: list[Level]) -> list[Level]:
    """``above``, the levels from depth 0 on, continued by ``levels``, which list the deepest first."""
    found = list(above)
    for c in reversed(levels):
        settled, left = np.zeros(len(c.key)), np.ones(len(c.key))
        if found:
            at = np.searchsorted(found[-1].key, shorter(c.key, len(found) - 1))
            settled, left = found[-1].settled[at], found[-1].left[at]
        estimate = (c.ones + 0.5) / (c.zeros + c.ones + 1)
        share = 1.0 if c.split is None else 1 / (1 + np.exp(np.clip(c.split - log_kt(c.zeros, c.ones), -700, 700)))
        found.append(Level(c.key, settled + left * estimate, settled + left * share * estimate, left * (1 - share)))
    return found


def log10_probability(levels: list[Level], code: np.ndarray) -> np.ndarray:
    """log10 probability of the next byte of each code after its context."""
    def places(k: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        key, at = shorter(decision(code, k)[0], depth), levels[depth].key
        place = np.minimum(np.searchsorted(at, key), len(at) - 1)
        rows = np.flatnonzero(at[place] == key)
        return rows, place[rows]

    levels = [x for x in levels if len(x.key)]
    seen, total = np.full(len(code), -1), np.zeros(len(code))
    for depth in range(len(levels)):
        seen[places(0, depth)[0]] = depth  # every byte after a context takes its first decision
    for k in range(8):
        one = np.full(len(code), 0.5)
        for depth, level in enumerate(levels):
            rows, at = places(k, depth)
            one[rows] = np.where(seen[rows] == depth, level.stop[at], level.settled[at] + level.left[at] / 2)
        one = np.clip(one, 1e-7, 1 - 1e-7)
        total += np.log10(np.where(decision(code, k)[1] == 1, one, 1 - one))
    return total
