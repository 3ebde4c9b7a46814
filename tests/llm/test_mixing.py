"""The mix keeps every document and stays within one block of the target weights, also after sources run out."""

from __future__ import annotations

import numpy as np
import pytest

from logtable.llm.mixing import mix_sources, plan_blocks, schedule


def ideal_shares(weights, blocks):
    """Blocks of each source after every slot of a mix that is split exactly, worked out slot by slot."""
    had = np.zeros(len(weights))
    for _ in range(int(blocks.sum())):
        room = 1.0
        while room > 1e-12 and (open_ := blocks - had > 1e-9).any():
            share = np.where(open_, weights, 0) / weights[open_].sum()
            step = min(room, ((blocks - had)[open_] / share[open_]).min())
            had, room = had + share * step, room - step
        yield had


CASES = [([1], [30]), ([1, 1, 1], [50, 50, 50]), ([0.7, 0.2, 0.07, 0.03], [700, 200, 70, 30]),
         ([0.9, 0.05, 0.05], [100, 900, 1]), ([1 / 3] + [2 / 3 / 299] * 299, [900] + [1, 2, 9] * 99 + [5, 5]),
         ([1 / n for n in range(1, 200)], [n % 23 + 1 for n in range(199)]), ([160 ** 0.5, 40 ** 0.5, 10 ** 0.5, 1], [160, 40, 10, 1])]


@pytest.mark.parametrize("weights, blocks", CASES)
def test_every_slot_is_within_one_block_of_the_ideal_mix(weights, blocks):
    weights, blocks = np.array(weights, float), np.array(blocks)
    done = np.zeros(len(weights), int)
    for (source, k), ideal in zip(schedule(weights, blocks), ideal_shares(weights, blocks), strict=True):
        assert k == done[source]
        done[source] += 1
        assert (abs(done - ideal) < 1 + 1e-5).all()
    assert (done == blocks).all()


def test_a_long_plan_is_stored_in_pieces(spark):
    weights, blocks = np.array([3.0, 1.0]), np.array([20, 30])
    whole, pieces = ([tuple(r) for r in plan_blocks(spark, weights, blocks, n).orderBy("_slot").collect()] for n in (50, 7))
    assert whole == pieces == [(s, k, i) for i, (s, k) in enumerate(schedule(weights, blocks))]


def test_many_sources(spark):
    docs = spark.createDataFrame([(i, i % 40) for i in range(4000)], "doc_id long, source int")
    got = mix_sources(docs, block_rows=10).orderBy("mix_position").collect()
    assert len({r.mix_position for r in got}) == 4000
    assert sum(r.in_balance for r in got) >= 3600
    seen = np.cumsum([[r.source == s for s in range(40)] for r in got if r.in_balance], 0)
    assert (abs(seen - np.arange(1, len(seen) + 1)[:, None] / 40) < 20).all()


def test_places_of_documents(spark):
    rows = [(i, "big" if i % 3 else None, 0) for i in range(3000)] + [(7, "small", 0)] * 200
    docs = spark.createDataFrame(rows, "doc_id long, source string, MIX_SLOT int").repartition(7)
    weights = {"big": 0.5, None: 0.3, "small": 0.2}
    got = mix_sources(docs, weights, block_rows=10).orderBy("mix_position").collect()
    assert len(got) == len(rows) == len({r.mix_position for r in got})
    mixed = [r for r in got if r.in_balance]
    assert len(mixed) >= 900
    for end in range(10, len(mixed) + 1, 10):
        for s, w in weights.items():
            assert abs(sum(r.source == s for r in mixed[:end]) - w * end) < 10


def test_empty_table_and_missing_weight(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame([(1, "a")], "doc_id long, source string"), {"b": 1.0})
