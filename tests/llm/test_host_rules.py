"""Measures of documents against plain Python, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

from logtable.llm.host_rules import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures(spark):
    texts = [None, "", " \n\n\t", "a", "é ü\n\né ü\né ü \n", "x y z x y z x", "#* <a>|&\n#* <a>|&", "a\r\na\r\na",
             "word " * 70, "\n".join("line %d of the text, one of many" % (i % 7) for i in range(40)), "ends\n", "\nb",
             " ".join("w%d" % i for i in range(3000)), "long" * 2000 + "\n" + "long" * 2000]
    docs = spark.createDataFrame([(i, t, "h", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words string")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        expected = plain(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, (i, t)
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_bad_host_loses_its_good_documents(spark):
    good = " ".join("word%d" % i for i in range(60))
    rows = [(i, good, f"fine{i % 5}") for i in range(200)]
    rows += [(1000 + i, "short" if i else good, "spam") for i in range(100)]
    rows += [(2000, good, "one"), (2001, "short", "one"), (3000, good, None), (3001, "short", None)]
    got = {r.doc_id: r.kept for r in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] for i in range(200))
    assert not any(got[1000 + i] for i in range(100))
    assert got[2000] and got[3000] and not got[2001] and not got[3001]


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
