"""The user table, its history and its snapshot forms, against plain-Python models."""

from __future__ import annotations

import datetime as dt

import brute
import plain_avro
from tables import USER_V1

from logtable.plans import users as U

INSTANT = dt.datetime(2026, 3, 15)


def by_key(records):
    out: dict = {}
    for r in records:
        out.setdefault(r["user_key"], []).append(r)
    for recs in out.values():
        recs.sort(key=lambda x: (x["offset"], x["partition"]))
    return out


def test_user_table_build(spark, odd):
    got = {r.user_key: tuple(r)[1:] for r in U.user_table_build(spark, odd).collect()}
    exp = {k: (r["user_id"], r["user_name"], r["email"], r["notifications_enabled"], r["offset"], r["timestamp"])
           for k, r in brute.current_users(odd).items()}
    assert got == exp


def test_deleted_users(spark, odd):
    got = {r.user_key: (r.deleted_at, r.versions) for r in U.deleted_users(spark, odd).collect()}
    exp = {}
    for k, recs in by_key(brute.changelog(odd)).items():
        if recs[-1]["is_delete"]:
            exp[k] = (recs[-1]["timestamp"], sum(1 for r in recs if not r["is_delete"]))
    assert got == exp


def test_user_table_as_of(spark, odd):
    got = {r.user_key: (r.user_id, r.email, r.valid_since) for r in U.user_table_as_of(spark, odd).collect()}
    exp = {}
    for k, recs in by_key(brute.changelog(odd)).items():
        seen = [r for r in recs if r["effective_time"] <= INSTANT]
        if seen and not seen[-1]["is_delete"]:
            exp[k] = (seen[-1]["user_id"], seen[-1]["email"], seen[-1]["effective_time"])
    assert got == exp


def test_user_version_history(spark, odd):
    got = {(r.user_key, r.offset): (r.is_deleted, r.email, r.valid_from, r.valid_to)
           for r in U.user_version_history(spark, odd).collect()}
    exp = {}
    for k, recs in by_key(brute.changelog(odd)).items():
        for i, r in enumerate(recs):
            nxt = recs[i + 1]["effective_time"] if i + 1 < len(recs) else None
            exp[(k, r["offset"])] = (r["is_delete"], r.get("email"), r["effective_time"], nxt)
    assert got == exp


def test_history_scan_crosses_offset_splits(spark):
    # Made-up changelog of one key spread over several offset splits.
    from pyspark.sql import functions as F
    from logtable.operators.changelog import effective_times, next_effective_time
    rows = [(1, o, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=(o * 7) % 50)) for o in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "user_key int, offset long, timestamp timestamp").withColumn("partition", F.lit(0))
    out = next_effective_time(effective_times(df, "user_key", split_width=20), "user_key", split_width=20)
    got = sorted((r.offset, r.effective_time, r.valid_to) for r in out.collect())
    running, exp = None, []
    for _k, o, t in rows:
        running = t if running is None else max(running, t)
        exp.append([o, running])
    for i in range(len(exp)):
        exp[i].append(exp[i + 1][1] if i + 1 < len(exp) else None)
    assert got == [tuple(e) for e in exp]


def stored(odd):
    schema = {1: USER_V1}
    out = {}
    for key, value in brute.rows(odd, "user_store", "key, value"):
        fields, _sid, reason = plain_avro.decode(value, schema)
        out[brute.int_key(key)] = fields
    return out


def test_user_table_upsert(spark, odd):
    got = {r.user_key: (r.user_id, r.email, r.source) for r in U.user_table_upsert(spark, odd).collect()}
    store = stored(odd)
    last = {k: recs[-1] for k, recs in by_key(brute.changelog(odd)).items()}
    exp = {k: (v["user_id"], v["email"], "store") for k, v in store.items() if k not in last}
    exp.update({k: (r["user_id"], r["email"], "changelog") for k, r in last.items() if not r["is_delete"]})
    assert got == exp


def test_table_reconcile(spark, odd):
    got = {r.user_key: (r.status, r.expected_email, r.actual_email) for r in U.table_reconcile(spark, odd).collect()}
    current = brute.current_users(odd)
    exp = {}
    for k, v in stored(odd).items():
        if k not in current:
            exp[k] = ("missing", v["email"], None)
        else:
            c = current[k]
            same = all(v[f] == c[f] for f in ("user_id", "user_name", "email", "notifications_enabled"))
            exp[k] = ("match" if same else "differs", v["email"], c["email"])
    assert got == exp


def test_store_export_round_trips(spark, odd):
    current = brute.current_users(odd)
    out = U.user_store_export(spark, odd).collect()
    assert len(out) == len(current)
    for r in out:
        k = int.from_bytes(bytes(r.key), "big", signed=True)
        fields, sid, reason = plain_avro.decode(bytes(r.value), {1: USER_V1})
        c = current[k]
        assert (sid, reason) == (1, None)
        assert fields == {f: c[f] for f in ("user_id", "user_name", "email", "notifications_enabled")}


def test_key_value_mismatch(spark, odd):
    got = sorted(tuple(r) for r in U.key_value_mismatch(spark, odd).collect())
    exp = sorted((r["partition"], r["offset"], r["user_key"], r["user_id"], r["timestamp"])
                 for r in brute.changelog(odd) if not r["is_delete"] and r["user_id"] != r["user_key"])
    assert got == exp


def test_user_churn_daily(spark, odd):
    got = {r.day: (r.created, r.deleted, r.restored) for r in U.user_churn_daily(spark, odd).collect()}
    exp: dict = {}

    def bump(day, i):
        c = list(exp.get(day, (0, 0, 0)))
        c[i] += 1
        exp[day] = tuple(c)
    for _k, recs in by_key(brute.changelog(odd)).items():
        if not recs[0]["is_delete"]:
            bump(recs[0]["effective_time"].date(), 0)
        for i, r in enumerate(recs):
            if r["is_delete"]:
                bump(r["effective_time"].date(), 1)
                if i + 1 < len(recs) and not recs[i + 1]["is_delete"]:
                    bump(recs[i + 1]["effective_time"].date(), 2)
    assert got == exp
