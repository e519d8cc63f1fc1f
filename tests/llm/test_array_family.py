"""The family of sorted arrays against plain dictionaries, one batch at a time."""

import random

import numpy as np

from studypay.llm.repeats import Family, first_holders


def test_batches_meet_every_level():
    rng, family, holders, later = random.Random(6), Family(), {}, set()
    for size in [300, 1, 40, 700, 5, 5, 90, 0, 2000, 3]:
        rows = {(rng.randrange(1500), rng.randrange(60)) for _ in range(size)}
        keys, docs = (np.array([r[i] for r in rows], t) for i, t in enumerate((np.uint64, np.int64)))
        family.add(*first_holders(keys, docs))
        for key in {k for k, _ in rows}:
            own = min(d for k, d in rows if k == key)
            other = holders.get(key, own)
            holders[key] = min(own, other)
            later |= {(max(own, other), key)} if own != other else set()
        keys, docs = family.holders()
        assert dict(zip(keys.tolist(), docs.tolist())) == holders and (np.diff(keys.astype(np.int64)) > 0).all()
        assert {pair for d, k in family.later for pair in zip(d.tolist(), k.tolist())} == later
        sizes = [len(keys) for keys, _ in family.levels]
        assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
