"""Topics moved to new offsets, and failed records put back at the end of their topic."""

from __future__ import annotations

import os

import brute
import pytest
from conftest import at

from logtable.plans import moves as M
from logtable.sources.commits import CommitTable, TopicTable
from logtable.sources.topics import TOPIC_TABLES


def test_migration_translates_positions(spark, odd, scratch):
    got = {(r.group_id, r.topic, r.partition): (r.old_position, r.new_position)
           for r in M.topic_migration(spark, odd, os.path.join(scratch, "out")).collect()}
    offsets: dict = {}
    for topic, table in TOPIC_TABLES.items():
        for r in brute.distinct_topic(odd, table):
            offsets.setdefault((topic, r["partition"]), []).append(r["offset"])
    latest: dict = {}
    for group, topic, part, committed, time in brute.rows(
            odd, "offset_commits", 'group_id, topic, "partition", committed_offset, commit_time'):
        latest[group, topic, part] = max(latest.get((group, topic, part), (time, committed)), (time, committed))
    exp = {}
    for (group, topic, part), (_time, old) in latest.items():
        there = offsets.get((topic, part), [])
        past_end = not there or old > max(there) + 1
        exp[group, topic, part] = (old, 0 if past_end else sum(o < old for o in there))
    assert got == exp

    for topic in TOPIC_TABLES:
        new = TopicTable(spark, os.path.join(scratch, "out", topic), "old_offset bigint").rows().collect()
        by_part: dict = {}
        for r in new:
            by_part.setdefault(r.partition, []).append((r.offset, r.old_offset))
        assert {p: [o for _n, o in sorted(v)] for p, v in by_part.items()} == {
            p: sorted(v) for (t, p), v in offsets.items() if t == topic}
        assert all(sorted(n for n, _o in v) == list(range(len(v))) for v in by_part.values())
    commits = CommitTable(spark, os.path.join(scratch, "out", "commits"), M.COMMIT_SCHEMA).rows().collect()
    assert {(r.group_id, r.topic, r.partition): r.committed_offset for r in commits} == {k: v[1] for k, v in exp.items()}


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_positions_in_gaps_and_at_the_ends(spark, width):
    old = [5, 6, 20, 21, 90]
    moved = spark.createDataFrame([("t", 0, o, n) for n, o in enumerate(old)], "topic string, partition int, old_offset long, offset long")
    asked = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(95)], "topic string, partition int, old_position long")
    got = {(r.partition, r.old_position): r.new_position for r in M.translate_positions(asked, moved, width).collect()}
    assert got == {(p, o): sum(x < o for x in old) if p == 0 and o <= 91 else 0 for p in (0, 1) for o in range(95)}
