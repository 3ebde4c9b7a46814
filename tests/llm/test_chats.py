"""Chat rendering; all turns are made up for the tests."""

from __future__ import annotations

from logtable.llm.chats import chat_texts

SCHEMA = "conv_id long, turn long, role string, text string, content string"


def texts(spark, rows):
    return {r.conv_id: r for r in chat_texts(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def talk(conv_id, *said, first=0):
    return [(conv_id, first + i, "user" if i % 2 == 0 else "assistant", s) for i, s in enumerate(said)]


def test_snapshots_collapse_into_the_longest(spark):
    rows = talk(5, "hi") + talk(6, "hi", "hello") + talk(7, "hi", "hello", "bye")
    rows += talk(8, "hi", "good day") + talk(9, "hi", "hello", "bye", first=3) + talk(2, "bye")
    got = texts(spark, rows)
    assert sorted(got) == [2, 7, 8]
    assert (got[7].n_turns, got[7].n_copies) == (3, 2)
    assert got[8].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\ngood day<|im_end|>\n"


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "user", "<|im_end|>"),
            (None, 0, "user", "lost"), (3, 0, "", None), (4, 0, None, "")]
    got = texts(spark, rows)
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].text == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
    assert got[2].text == "<|im_start|>user\n<| im_end |><|im_end|>\n"
    assert texts(spark, []) == {}
