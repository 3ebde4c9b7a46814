"""Erasure and trimming against plain-Python models, and the laws they keep."""

from __future__ import annotations

import datetime as dt
import os

import brute
import plain_avro
from conftest import at
from tables import int_key, user_value, write_folder

from logtable.plans import notifications as N, retention as R, users as U
from logtable.sources.commits import CommitTable
from logtable.sources.topics import ENVELOPE_COLUMNS

T = dt.datetime(2026, 3, 15)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def folder_with(source: str, target: str, **tables) -> str:
    """``source`` with some of its tables replaced."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    for name, df in tables.items():
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_erasure(spark, odd, scratch):
    got = rows(R.user_erasure(spark, odd, os.path.join(scratch, "out")))
    erased = {r["user_key"] for r in brute.changelog(odd)} - set(brute.current_users(odd))
    schemas = brute.registry(odd)["user-updates-value"]
    exp = []
    for r in brute.distinct_topic(odd, "user_updates"):
        owner = brute.int_key(r["key"])
        if r["key"] is None and r["value"] is not None:
            owner = (plain_avro.decode(r["value"], schemas)[0] or {}).get("user_id")
        if r["value"] is None or owner not in erased:
            exp.append(("changelog", r["partition"], r["offset"], r["key"], r["value"]))
    exp += [("store", None, None, k, v) for k, v in brute.rows(odd, "user_store", "key, value") if brute.int_key(k) not in erased]
    sent = {(p, o): key for p, o, _t, key, *_ in brute.notifications(odd)[0] if key not in erased}
    notified = {(r[1], r[2]): r for r in got if r[0] == "notifications"}
    assert {place: brute.int_key(bytes(r[3])) for place, r in notified.items()} == sent
    plain = [(*r[:3], *(None if b is None else bytes(b) for b in r[3:])) for r in got if r[0] != "notifications"]
    assert sorted(plain, key=repr) == sorted(exp, key=repr) and erased
    assert CommitTable(spark, os.path.join(scratch, "out", "complete"), "erased_users bigint").current().first()[0] == len(erased)


def test_erasing_again_removes_nothing(spark, odd, scratch):
    once = R.user_erasure(spark, odd, os.path.join(scratch, "out"))
    changelog = CommitTable(spark, os.path.join(scratch, "out", "changelog"), R.ENVELOPE).current()
    assert changelog.where("topic IS NULL OR timestamp IS NULL OR timestampType IS NULL").count() == 0
    store = once.where("source = 'store'").select("key", "value")
    data = folder_with(odd, os.path.join(scratch, "data"), user_updates=changelog, user_store=store)
    assert rows(U.user_table_build(spark, data)) == rows(U.user_table_build(spark, odd))
    assert rows(R.user_erasure(spark, data)) == rows(once)


def test_whose_data_a_record_is(spark, scratch):
    # Made-up users: 1 is deleted, 2 deleted and restored, 3 never deleted.
    value = {n: user_value(n, f"user {n}", f"{n}@example.com", True) for n in (1, 2, 3)}
    updates = [(1, value[1]), (2, value[2]), (3, value[1]), (None, value[1]), (None, value[3]), (1, value[3]), (1, b"broken"),
               (None, b"broken"), (None, None), (1, None), (2, None), (2, value[2])]
    data = write_folder(spark, os.path.join(scratch, "data"), {
        "user_updates": [(int_key(k), v, 0, o, at(o)) for o, (k, v) in enumerate(updates)]},
        store=[(int_key(k), value[k]) for k in (1, 2, 3)])
    got = R.user_erasure(spark, data).collect()
    assert sorted(r.offset for r in got if r.source == "changelog") == [1, 2, 4, 7, 8, 9, 10, 11]
    assert sorted(brute.int_key(bytes(r.key)) for r in got if r.source == "store") == [2, 3]


def test_trimming(spark, odd, scratch):
    trimmed = R.changelog_trim(spark, odd)
    counting = {}
    for r in brute.changelog(odd):
        if r["effective_time"] <= T:
            counting[r["user_key"]] = max(r["offset"], counting.get(r["user_key"], -1))
    exp = {(r["partition"], r["offset"]) for r in brute.distinct_topic(odd, "user_updates")
           if r["key"] is not None and r["offset"] >= counting.get(brute.int_key(r["key"]), -1)}
    got = [(r.partition, r.offset) for r in trimmed.collect()]
    assert trimmed.columns == ENVELOPE_COLUMNS and len(got) == len(set(got)) and set(got) == exp

    data = folder_with(odd, os.path.join(scratch, "data"), user_updates=trimmed)
    assert rows(R.changelog_trim(spark, data)) == rows(trimmed)
    assert rows(U.user_table_build(spark, data)) == rows(U.user_table_build(spark, odd))
    later = [N.delivery_notifications(spark, d).where("event_time >= '2026-03-15'") for d in (data, odd)]
    assert rows(later[0]) == rows(later[1]) != []
