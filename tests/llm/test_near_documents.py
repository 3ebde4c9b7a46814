"""Groups of near copies against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logtable.llm.components import components
from logtable.llm.near_documents import bucket_keys, group_documents
from logtable.llm.similar_sets import links_by_key, one_per_key, without_chains


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def smallest_reached(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 25)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7)]
    expected = smallest_reached({n for l in links for n in l}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    alone = {a for a, b in links if a == b and not any(a in l and l[0] != l[1] for l in links)}
    assert got == {n: c for n, c in expected.items() if n not in alone}


def test_common_keys_connect_their_ids(spark):
    rng = random.Random(3)
    rows = [(7, i) for i in range(1, 60)] + [(rng.randrange(100, 160), rng.randrange(1000, 1090)) for _ in range(100)]
    expected = smallest_reached({i for _, i in rows}, [(a, b) for k, a in rows for l, b in rows if k == l])
    rng.shuffle(rows)
    sent = []
    for part in (rows[:80], rows[80:]):
        keys, ids = one_per_key(np.array([k for k, _ in part], np.uint64), np.array([i for _, i in part], np.uint64))
        assert (keys == 7).sum() == 1
        sent += [(k, i) for k, i in zip(keys.view(np.int64).tolist(), ids.view(np.int64).tolist(), strict=True)]
    links = links_by_key(spark.createDataFrame(sent, "key long, id long")).collect()
    assert smallest_reached(expected, [(r.a, r.b) for r in links]) == expected


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_of_any_sizes_have_a_common_key(percent):
    rng = np.random.default_rng(5)
    for size in range(1, 400):
        larger = np.sort(rng.choice(1 << 44, size * 100 // percent, replace=False))
        smaller = np.sort(rng.choice(larger, size, replace=False))
        keys, owners = bucket_keys(np.concatenate([larger, smaller]), np.array([0, len(larger), len(larger) + size]), percent)
        assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist()), size


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, size, percent):
    rng = random.Random(1)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two three"), (5, "one two  three\n"), (6, "two one three"),
            (7, " "), (8, "a " * 50), (9, "a " * 30)]
    passage = " ".join("p%d" % i for i in range(40))
    for family in range(25):
        words = ["f%dw%d" % (family, i) for i in range(rng.choice([5, 8, 20, 60, 150, 400]))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(0, 2 + len(words) // 40)):
                place = rng.randrange(len(copy))
                copy[place:place + rng.randrange(0, 2)] = ["x%d" % rng.randrange(10 ** 6)] * rng.randrange(0, 2)
            text = " ".join(copy) + (" " + passage if rng.random() < 0.2 else "")
            rows.append((len(rows) + 5, text.upper() if rng.random() < 0.1 else text))
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reached(sets, links)
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(docs.repartition(4), size, percent).collect()}
    assert len(links) > 100
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_chains_are_compared_link_by_link(spark):
    # Text "i" has the keys i and i + 1, so each has one in common with the next.
    found = spark.createDataFrame([(i, 0, str(i)) for i in range(100)] + [(i, 200, str(i)) for i in range(200, 205)],
                                  "id long, group long, content string")

    def keys_of(texts):
        numbers = np.array([int(texts.data[a:b].tobytes()) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])], np.uint64)
        return np.concatenate([numbers, numbers + np.uint64(1)]), np.tile(np.arange(len(numbers)), 2)

    groups = {}
    for r in without_chains(found, keys_of, whole=10).collect():
        assert r.content == str(r.id)
        groups.setdefault(r.group, set()).add(r.id)
    assert groups.pop(200) == set(range(200, 205))
    assert all(any({i, i + 1} <= g for g in groups.values()) for i in range(99))
    assert max(map(len, groups.values())) <= 3


def test_short_sets_have_no_key_that_all_share():
    rng = np.random.default_rng(6)
    sets = [np.sort(rng.choice(1 << 44, 6, replace=False)) for _ in range(5000)]
    keys, _ = bucket_keys(np.concatenate(sets), np.arange(0, 30001, 6), 85)
    assert np.unique(keys, return_counts=True)[1].max() <= 2


def test_large_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(without_chains, "__defaults__", (2,))
    test_matches_all_pairs(spark, 4, 85)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (4, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in group_documents(docs).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (4, 4)]
    assert group_documents(docs.limit(0)).count() == 0
