"""Periodic runs against a plain search over all stretches."""

from __future__ import annotations

import hashlib
import random

from logtable.llm.periodic_runs import collapse_runs, run_digests


def plain_runs(words, least, times):
    """All runs as (start, length, period), by trying each period at each place."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            long = len(stretch) >= max(least, times * period)
            if long and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_matches_plain_search(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a"), (4, "a " * 100), (5, "a b " * 5 + "a"), (6, "é é é " * 40)]
    for i in range(7, 200):
        words = []
        for _ in range(rng.randrange(1, 6)):
            # Phrases that hold repeats themselves, repeated a broken number of times.
            phrase = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
            words += (phrase * 12)[:rng.randrange(1, 12 * len(phrase))]
            words += [str(rng.random()) for _ in range(rng.choice([0, 0, 1, 3]))]
        rows.append((i, rng.choice([" ", "\n", "\t \v"]).join(words)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, RUNS string").repartition(3)
    for least, times in ((24, 3), (6, 3), (8, 4)):
        got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(docs, least, times).collect()}
        for i, text in rows:
            words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\v", " ").split(" ") if w]
            runs = plain_runs(words, least, times)
            assert got[i] == (runs, collapsed(words, runs)), i


def test_digests(spark):
    rows = [(1, None), (2, "a b c " * 8 + "x " + "d e " * 12 + "y"), (2, "a b c " * 8 + "x " + "d e " * 12 + "y"),
            (None, "z " * 30)]
    got = sorted(run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: r.doc_id or 0)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[0]) == (None, 1, 0, 30, 1, 30000, digest("0,30,1\n"), digest("z"))
    assert tuple(got[1]) == (1, 0, None, None, None, None, digest(""), digest(""))
    assert got[2] == got[3]
    assert tuple(got[2]) == (2, 2, 25, 24, 2, 12000, digest("0,24,3\n25,24,2\n"), digest("a b c x d e y"))


def test_one_very_long_text(spark):
    text = "start " + "one two three four five six seven " * 100_000 + "end"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 700_000, 7)]
    assert row.collapsed_text == "start one two three four five six seven end"
    assert collapse_runs(docs.limit(0)).count() == 0
