"""Benchmark matches against a plain search for every window."""

from __future__ import annotations

import random
import re
import tracemalloc

import pytest

from logtable.llm.decontaminate import ITEM_BYTES, clean_documents, find_items, index_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    ws, hit, names = words(text), set(), set()
    for name, item in items:
        iw = words(item)
        size = min(10, len(iw))
        for i in range(len(iw) - size + 1 if iw else 0):
            for p in range(len(ws) - size + 1):
                if ws[p:p + size] == iw[i:i + size]:
                    hit.update(range(p, p + size))
                    names.add("" if name is None else str(name))
    longest = 0
    for _, item in items:
        iw = words(item)
        for i in range(len(iw)):
            for p in range(len(ws)):
                k = 0
                while i + k < len(iw) and p + k < len(ws) and iw[i + k] == ws[p + k]:
                    k += 1
                longest = max(longest, k if k >= 10 or k == len(iw) else 0)
    return len(ws), len(hit), sorted(names), longest


def test_index_of_a_long_item_is_small():
    text = " ".join(f"w{i % 9973}" for i in range(20_000))
    tracemalloc.start()
    items = index_items(["a", "b"], [text, text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(items.starts) == 20_000 - 9 and len(items.owners) == 2 * len(items.starts)
    # Copies of all suffixes would take 3 GB.
    assert peak < 100 << 20


@pytest.mark.parametrize("item_bytes", [ITEM_BYTES, 400])
def test_matches_plain_search(spark, item_bytes):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "été", "x1", "end.", "a-b", "ÀB", "zz"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([11, 14, 25])))) for i in range(12)]
    items += [(20, items[3][1]), (20, "one two three"), (21, ""), (22, None), (23, "..."), (None, "lone item here"), (24, "solo")]
    docs = [None, "", "?!", "one two three", "one two", "THE one, two; THREE", "solo", "lone item here lone item here"]
    for _ in range(80):
        ws = []
        for _ in range(rng.randrange(1, 5)):
            source = words(rng.choice(items[:12])[1])
            start = rng.randrange(len(source))
            ws += source[start:start + rng.randrange(3, 20)] if rng.random() < 0.7 else ["other", "words"]
        docs.append(rng.choice([" ", ", ", "\n"]).join(ws))
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.longest_match, r.matches) for r in find_items(
        spark.createDataFrame(rows, "doc_id long, text string, n_hit string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes).collect()}
    for i, text, _ in rows:
        expected = plain(text, items)
        assert got[i][:4] == expected, (i, text)
        assert sum(m.words for m in got[i][4]) == expected[1]


def test_clean_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 5), (2, "one two", 6), (3, None, 7)], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    left = clean_documents(docs, items)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == [(2, "one two", 6), (3, None, 7)]
    assert clean_documents(docs, items.limit(0)).count() == 3
    assert clean_documents(docs.limit(0), items).count() == 0
