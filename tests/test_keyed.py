"""Split per-key scans and the as-of join against a dictionary model on random logs."""

from __future__ import annotations

import bisect
import datetime as dt

from hypothesis import given, settings, strategies as st, HealthCheck

from pyspark.sql import functions as F

from logtable.operators.changelog import as_of_join, effective_times
from logtable.operators.topics import late_records

T0 = dt.datetime(2026, 3, 1)

# A random changelog: (key, minute, is_delete) in offset order; key 0 is a hot key.
changes = st.lists(st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.integers(0, 300), st.booleans()),
                   min_size=1, max_size=40)
events = st.lists(st.tuples(st.sampled_from([0, 0, 1, 2, 3]), st.integers(0, 320)), min_size=1, max_size=40)


def model(chg, evs):
    running: dict = {}
    versions: dict = {}
    for off, (k, m, d) in enumerate(chg):
        running[k] = max(running.get(k, m), m)
        versions.setdefault(k, []).append((running[k], off, d))
    out = {}
    for i, (k, m) in enumerate(evs):
        vs = versions.get(k, [])
        j = bisect.bisect_right([(t, o) for t, o, _ in vs], (m, float("inf")))
        out[i] = None if j == 0 else (vs[j - 1][1], vs[j - 1][2])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(chg=changes, evs=events)
def test_as_of_join_matches_model(spark, chg, evs):
    log = spark.createDataFrame([(k, off, 0, T0 + dt.timedelta(minutes=m), d) for off, (k, m, d) in enumerate(chg)],
                                "key int, offset long, partition int, timestamp timestamp, is_delete boolean")
    versions = effective_times(log, "key", split_width=4)
    ev = spark.createDataFrame([(i, k, T0 + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(evs)],
                               "id int, key int, event_time timestamp")
    joined = as_of_join(ev, versions, key="key", event_time="event_time", version_time="effective_time",
                        version_order=["offset", "partition"], version_cols=["offset", "is_delete"],
                        split_seconds=600)
    got = {r.id: (None if r.version is None else (r.version.offset, r.version.is_delete)) for r in joined.collect()}
    assert got == model(chg, evs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(minutes=st.lists(st.integers(0, 100), min_size=1, max_size=50))
def test_late_records_match_model(spark, minutes):
    rows = [("t", 0, off * 3, T0 + dt.timedelta(minutes=m)) for off, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.offset, r.lateness_ms) for r in late_records(df, split_width=10).collect()}
    exp, best = set(), None
    for _t, _p, off, ts in rows:
        if best is not None and ts < best:
            exp.add((off, int((best - ts).total_seconds() * 1000)))
        best = ts if best is None else max(best, ts)
    assert got == exp


def test_hot_key_is_spread_over_splits(spark):
    # One made-up key with many records: the scan runs in several (key, split) groups.
    log = spark.createDataFrame([(7, off, 0, T0 + dt.timedelta(seconds=off)) for off in range(1000)],
                                "key int, offset long, partition int, timestamp timestamp")
    from logtable.operators.keyed import SPLIT, split_by_range
    splits = log.select(split_by_range(F.col("offset"), 100).alias(SPLIT)).distinct().count()
    assert splits == 10
    out = effective_times(log, "key", split_width=100)
    assert out.where(F.col("effective_time") != F.col("timestamp")).count() == 0
