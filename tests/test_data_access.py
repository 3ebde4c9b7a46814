"""The export of everything held on users, against a plain-Python model."""

from __future__ import annotations

import os

import brute
import plain_avro

from logtable.plans.data_access import user_data_export


def test_every_item_held_on_a_user(spark, odd, scratch):
    got = user_data_export(spark, odd, scratch)
    schemas = brute.registry(odd)["user-updates-value"]
    exp, unread = [], set()

    def item(user, kind, place=(None, None, None), **fields):
        if user is not None:
            exp.append((user, kind, *place, *(fields.get(c) for c in got.columns[5:])))

    for r in brute.distinct_topic(odd, "user_updates"):
        key, place = brute.int_key(r["key"]), (r["partition"], r["offset"], r["timestamp"])
        if r["value"] is None:
            item(key, "deletion", place)
            continue
        fields, _id, reason = plain_avro.decode(r["value"], schemas)
        if reason:
            unread.add(("user-updates", *place[:2], reason))
        else:
            item(fields["user_id"] if r["key"] is None else key, "profile", place, **fields)
    for key, value in brute.rows(odd, "user_store", "key, value"):
        item(brute.int_key(key), "store", **plain_avro.decode(value, schemas)[0])
    for e in brute.decoded_events(odd):
        if e["reason"]:
            unread.add(("package-events", e["partition"], e["offset"], e["reason"]))
        else:
            item(e["user_id"], "event", (e["partition"], e["offset"], e["timestamp"]), type=e["event_type"],
                 event_id=e["event_id"], package_id=e["package_id"])
    for part, offset, time, key, _user, email, kind in brute.notifications(odd)[0]:
        item(key, "notification", (part, offset, time), type=kind, email=email)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(exp, key=repr)
    assert {r[1] for r in exp} == {"profile", "deletion", "store", "event", "notification"}

    listed = spark.read.parquet(os.path.join(scratch, "undecodable"))
    assert {(r.topic, r.partition, r.offset, r.reason) for r in listed.collect()} == unread and listed.count() == len(unread)
