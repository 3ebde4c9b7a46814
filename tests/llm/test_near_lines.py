"""Line removal: exact repeats always go, almost equal lines nearly always, others never."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from logtable.llm.arrays import texts_of
from logtable.llm.near_lines import ALIKE, drop_repeated_lines, line_keys
from logtable.llm.similar_sets import SKETCHED, without_strangers


def test_exact_and_near_repeats(spark):
    rng = random.Random(4)

    def line(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    first = [line(rng.choice([1, 3, 8, 30, 90])) for _ in range(200)]
    fresh = [line(12) for _ in range(200)]
    near = [x[:len(x) // 2] + "Z" + x[len(x) // 2 + 1:] for x in first if len(x) >= 120]
    rows = [(i, "\n".join(first[i * 20:i * 20 + 20])) for i in range(10)]
    rows += [(100 + i, "\n".join([fresh[i], first[i], "", fresh[i + 100], first[i]]) + "\n") for i in range(100)]
    rows += [(300 + i, x) for i, x in enumerate(near)]
    docs = spark.createDataFrame([(*r, 5) for r in rng.sample(rows, len(rows))], "doc_id long, text string, N_LINES int")
    got = {r.doc_id: r for r in drop_repeated_lines(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == rows[i][1] for i in range(10))
    for i in range(100):
        assert got[100 + i].text == "\n".join([fresh[i], "", fresh[i + 100]]) + "\n"
        assert (got[100 + i].n_lines, got[100 + i].n_removed_lines) == (4, 2)
    assert sum(got[300 + i].text == "" for i in range(len(near))) >= 0.98 * len(near)


def test_one_changed_letter_in_lines_of_ordinary_length(spark):
    rng = random.Random(6)
    rows = [(0, "Copyright 2019 The Example Project Authors, Inc"), (1000, "Copyright 2020 The Example Project Authors, Inc")]
    for i in range(1, 200):
        letters = "абвгдежзиклмнопрстуфхцчшщ" if i % 2 else "abcdefghijklmnopqrstuvwxyz"
        line = "".join(rng.choice(letters) for _ in range(rng.randrange(32, 81)))
        place = rng.randrange(len(line))
        rows += [(i, line), (1000 + i, line[:place] + "#" + line[place + 1:])]
    # Rows of the same few digits in another order are different lines.
    rows += [(2000 + i, " ".join(rng.choice("0123") for _ in range(40))) for i in range(50)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == text for i, text in rows if i < 1000 or i >= 2000)
    assert got[1000] == ""
    assert sum(got[1000 + i] == "" for i in range(200)) >= 195


def test_different_short_lines_have_no_common_key():
    rng = random.Random(7)
    lines = sorted({"".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(1, 14))) for _ in range(5000)})
    texts = texts_of(pa.array(lines))
    keys, _, _ = line_keys(texts, texts.offsets[:-1], texts.offsets[1:])
    assert (keys > 0).any(1).all()
    assert np.unique(keys[keys > 0], return_counts=True)[1].max() < 20


def test_lines_that_meet_by_chance_are_not_compared(spark):
    rng = random.Random(9)
    # Made-up lines of 300 letters: each with a copy that has 10 changed letters, which leaves about 68 % in common.
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(300)]
    for line in lines[:300]:
        letters = list(line)
        for place in rng.sample(range(300), 10):
            letters[place] = "#"
        lines.append("".join(letters))
    texts = texts_of(pa.array(lines))
    _, sketches, enough = line_keys(texts, texts.offsets[:-1], texts.offsets[1:])
    assert enough.all()
    # Bucket 1000 + i has a line, its copy and a stranger; 2000 + i two strangers; 3000 a set without a sketch.
    rows = [(1000 + i, x) for i in range(200) for x in (i, 300 + i, (i + 7) % 300)]
    rows += [(2000 + i, x) for i in range(200) for x in (i, i + 50)] + [(3000, 1), (3000, 9999)]
    rows += [(4000, i) for i in range(SKETCHED + 1)]
    known = [(i, bytes(s)) for i, s in enumerate(sketches)]
    got = without_strangers(spark.createDataFrame(rows * 2, "key long, id long"),
                            spark.createDataFrame(known + known[:5], "id long, sketch binary"), ALIKE)
    wanted = [(1000 + i, x) for i in range(200) for x in (i, 300 + i)] + rows[-SKETCHED - 3:]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(rng.choice([3, 20, 60, 200]))) for _ in range(60)]
    for _ in range(240):
        line = list(rng.choice(lines))
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        lines.append("".join(line))
    lines = [x for x in lines if x.strip()]
    sets = [{x[i:i + 6] for i in range(max(len(x) - 5, 1))} for x in lines]
    group = list(range(len(lines)))
    near = {(i, j): 100 * len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i in range(len(lines)) for j in range(i)}
    for (i, j), share in near.items():
        if share >= 60:
            group = [group[j] if g == group[i] else g for g in group]
    first = {g: group.index(g) for g in group}
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(
        list(enumerate(lines)), "doc_id long, text string")).collect()}
    gone = {i for i in got if not got[i]}
    wanted = {i for i in range(len(lines)) if first[group[i]] < i}
    # Nothing goes that all pairs would keep; of the rest, buckets may miss some near the limit.
    assert gone <= wanted
    assert len(gone) >= 0.97 * len(wanted)


def test_rulers_of_any_length_are_equal(spark):
    docs = spark.createDataFrame([(1, "-" * 60), (2, "-" * 300), (3, "=" * 60)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "-" * 60, 2: "", 3: "=" * 60}


def test_odd_rows(spark):
    rows = [(None, "same line"), (1, None), (2, ""), (3, "\n \n"), (4, "same line"), (4, "same line"), (5, "same line\nsame line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect() if r.doc_id != 1)
    assert got == [(0, "same line"), (2, ""), (3, "\n \n"), (4, "same line"), (4, "same line"), (5, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
