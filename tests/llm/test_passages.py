"""Passage removal against a plain word-by-word version."""

from __future__ import annotations

import random

from logtable.llm.passages import drop_repeated_passages


def plain(rows, window):
    """Expected kept text and removed count by id, window by window."""
    words = {i: (t or "").replace("\t", " ").replace("\n", " ").split(" ") for i, t in rows}
    words = {i: [w for w in ws if w] for i, ws in words.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p:p + window]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for p in range(len(ws) - window + 1):
            if first[tuple(ws[p:p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (" ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone))
    return out


def test_matches_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["a", "bb", "ccc", "Éa", "dd d", "a-very-long-word-of-more-than-eight-bytes", "x" * 300]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (4, 5, 6, 12, 30)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a"), (4, "a " * 40), (5, "a " * 40)]
    for i in range(6, 120):
        ws = []
        for _ in range(rng.randrange(1, 5)):
            ws += rng.choice(shared) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(9)]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(ws)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_words int").repartition(5)
    for window in (5, 8):
        got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed)
               for r in drop_repeated_passages(docs, window=window, sketch_bits=16).collect()}
        assert got == plain(rows, window)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(str(i) for i in range(60))
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (1, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs, sketch_bits=16).collect())
    assert got == [(0, 0), (1, 0), (2, 60), (2, 60)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs, sketch_bits=16).count() == 0
