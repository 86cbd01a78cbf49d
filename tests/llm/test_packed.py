"""Packed columns come back as they were, and equal codes are added up."""

from collections import Counter

import numpy as np

from fleet_signals.llm import lm_scoring, packed


def test_columns_return_unchanged():
    rng = np.random.default_rng(1)
    code = rng.integers(0, 2**64, 1000, np.uint64)
    assert (packed.turned_back(packed.turned(code)) == code).all()
    assert packed.latest(packed.turned(np.array([0x0102030405060708], np.uint64)), 2)[0] == 0x0706
    value, small = rng.random(1000), rng.integers(0, 9, 1000).astype(np.uint32)
    for got, want in zip(packed.unpack(packed.pack(code, value, small), np.uint64, np.float64, np.uint32), (code, value, small), strict=True):
        assert got.dtype == want.dtype and (got == want).all()


def test_no_codes_give_no_rows():
    none = np.zeros(0, np.uint64)
    assert packed.by_family(none, 3, none).num_rows == 0


def test_counts_of_families_add_up_and_steps_hold_whole_parts(monkeypatch):
    monkeypatch.setattr(lm_scoring, "STEP", 50)
    rng = np.random.default_rng(2)
    deliveries = [packed.turned(rng.integers(0, 2**7, 2000).astype(np.uint64) << np.uint64(20)) for _ in range(5)]
    batches = [packed.by_family(found, lm_scoring.TOP + 1, n, n) for found, n in (np.unique(d, return_counts=True) for d in deliveries)]
    rows = sorted(r for b in batches for r in packed.rows([b], "family", "data"))
    batch = lambda rows: packed.pa.record_batch({"family": [r[0] for r in rows], "data": [r[1] for r in rows]})
    steps = list(lm_scoring._parts(lm_scoring._merge([batch(rows[:7]), batch(rows[7:])])))
    assert {int(c): int(k) for code, n, _ in steps for c, k in zip(code, n, strict=True)} == Counter(np.concatenate(deliveries).tolist())
    parts = [set(packed.latest(code, lm_scoring.TOP + 1).tolist()) for code, *_ in steps]
    assert len(steps) > 1 and sum(map(len, parts)) == len(set().union(*parts))
