"""Links found with the prefix tree connect what comparing all pairs connects."""

from __future__ import annotations

import numpy as np

from logtable.llm.set_trie import links_between


def groups(count, links):
    label = list(range(count))
    for a, b in links:
        x, y = label[a], label[b]
        label = [min(x, y) if v in (x, y) else v for v in label]
    return label


def test_against_all_pairs():
    rng = np.random.default_rng(0)
    for _ in range(60):
        sets = set()
        for _ in range(rng.integers(1, 5)):
            base = rng.integers(0, 10 ** 9, rng.integers(1, 60))
            for _ in range(rng.integers(1, 12)):
                copy = base[rng.random(len(base)) < 0.95]
                sets.add(tuple(np.unique(np.concatenate([copy, rng.integers(0, 10 ** 9, rng.integers(0, 3))]))))
        sets = [np.array(s, np.int64) for s in sets if s]
        pairs = [(a, b) for a in range(len(sets)) for b in range(a)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
        found = links_between(sets, 85)
        assert {(max(l), min(l)) for l in found} <= set(pairs)
        assert groups(len(sets), found) == groups(len(sets), pairs)
