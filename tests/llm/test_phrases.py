"""Collocations against plain counting, with tables small enough to burst and to be written out."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logtable.llm import phrases
from logtable.llm.phrases import PhraseTrie, mine_phrases


def plain(rows, least, top):
    """All rows of the result, by counting every phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {k: a for k, a in counts.items() if a >= least and len(k) > 2}
    covered = set()
    for (lang, *words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i:i + size])
                if 100 * a >= 80 * found[inner]:
                    covered.add(inner)
    rows = []
    for key, a in found.items():
        if key in covered:
            continue
        cuts = []
        for k in range(2, len(key)):
            l, r = counts[key[:k]], counts[(key[0], *key[k:])]
            cuts.append((2000000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        rows.append((key[0], -score, -a, " ".join(key[1:]).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows(rng, n):
    rows = [(None, None), ("en", ""), ("en", " ,.\n"), (None, "a b " * 50), ("und", "a b " * 10)]
    fixed = ["New York City", "in spite of", "é è ê ë", "a a a a a", "x-ray, machine"]
    for _ in range(n):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefghijklmnop") * rng.choice([1, 1, 3])
                 for _ in range(rng.randrange(1, 60))]
        rows.append((rng.choice(["en", "de"]), "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"]) for w in words)))
    return rows


@pytest.mark.parametrize("least, top", [(30, 2000), (3, 40)])
def test_matches_plain_counting(spark, least, top):
    rows = made_up_rows(random.Random(least), 400)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, a int").repartition(5)
    got = sorted(tuple(r) for r in mine_phrases(docs, least=least, top=top).collect())
    assert got == plain(rows, least, top)


def test_words_that_are_names_of_other_languages(spark):
    rows = [("es", "parte de la casa"), ("de", "es war so"), ("fr", "en effet de la"), ("en", "de facto fr")] * 40
    got = sorted(tuple(r) for r in mine_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(1)).collect())
    assert got == plain(rows, 30, 2000)


def test_tables_burst_and_runs_are_written(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 4)
    rng = random.Random(2)
    for size in (1, 2, 3, 4):
        trie, counts, runs = PhraseTrie(size), Counter(), Counter()
        trie.words = [("en", w) for w in "abcdefgh"]
        for _ in range(40):
            rows = phrases.np.array([[min(int(rng.expovariate(0.5)), 7) for _ in range(size)] for _ in range(50)])
            trie.add(rows, phrases.np.ones(50, int))
            counts.update(" ".join("abcdefgh"[i] for i in row) for row in rows)
            for batch in trie.spill(30):
                runs.update(dict(zip(batch["phrase"].to_pylist(), batch["a"].to_pylist(), strict=True)))
            assert trie.held <= 30
        for batch in trie.spill(0):
            runs.update(dict(zip(batch["phrase"].to_pylist(), batch["a"].to_pylist(), strict=True)))
        assert runs == counts


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
