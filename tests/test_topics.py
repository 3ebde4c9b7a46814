"""Topic-level jobs: reference SQL comparisons and laws of the writers."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

import brute
import plain_avro
from tables import USER_V1

from pyspark.sql import functions as F

from logtable.plans import topic_jobs as T
from logtable.sources.commits import TopicTable

TABLES = ["package_events", "user_updates", "sample_data", "retry_data", "offset_commits"]

CASES = [("topic_dedup", T.topic_dedup, T.TOPIC_DEDUP_SQL),
         ("partition_stats", T.partition_stats, T.PARTITION_STATS_SQL),
         ("topic_throughput_hourly", T.topic_throughput_hourly, T.TOPIC_THROUGHPUT_HOURLY_SQL),
         ("late_records", T.late_records, T.LATE_RECORDS_SQL),
         ("producer_retry_duplicates", T.producer_retry_duplicates, T.PRODUCER_RETRY_DUPLICATES_SQL),
         ("consumer_lag", T.consumer_lag, T.CONSUMER_LAG_SQL),
         ("offsets_for_time", T.offsets_for_time, T.OFFSETS_FOR_TIME_SQL),
         ("changelog_compact", T.changelog_compact, T.CHANGELOG_COMPACT_SQL),
         ("topic_bounded_read", T.topic_bounded_read, T.TOPIC_BOUNDED_READ_SQL),
         ("topic_resume", T.topic_resume, T.TOPIC_RESUME_SQL)]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (int, float, bool)):
        return int(v)
    return v


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    got = sorted((tuple(norm(x) for x in r) for r in job(spark, odd).collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in duck(odd, sql)), key=repr)
    assert got == exp


def test_resume_twice_reads_nothing_new(spark, sf0001, scratch):
    commits = os.path.join(scratch, "commits")
    first = T.topic_resume(spark, sf0001, commits_dir=commits).count()
    assert first > 0
    assert T.topic_resume(spark, sf0001, commits_dir=commits).count() == 0


def test_bounded_read_all_and_values(spark, odd):
    n = len(brute.distinct_topic(odd, "retry_data"))
    assert T.topic_bounded_read(spark, odd, n=0).count() == n
    assert T.topic_bounded_read(spark, odd, n=5, values_only=True).columns == ["value"]


def test_publish_laws(spark, odd):
    rows = [r.asDict() for r in T.topic_publish(spark, odd).collect()]
    src = brute.distinct_topic(odd, "retry_data")
    assert len(rows) == len(src)
    per_key: dict = {}
    per_part: dict = {}
    for r in rows:
        if r["key"] is not None:
            per_key.setdefault(bytes(r["key"]), []).append(r)
        per_part.setdefault(r["partition"], []).append(r["offset"])
    for offsets in per_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    for recs in per_key.values():
        assert len({r["partition"] for r in recs}) == 1
        by_src = sorted(recs, key=lambda r: (r["src_partition"], r["src_offset"]))
        assert [r["offset"] for r in by_src] == sorted(r["offset"] for r in recs)


def test_typed_keys_round_trip(spark, odd):
    rows = T.topic_typed_keys(spark, odd).collect()
    src = {}
    for table in ["package_events", "user_updates", "sample_data", "retry_data"]:
        for x in brute.distinct_topic(odd, table):
            src[(x["topic"], x["partition"], x["offset"])] = x["key"]
    assert len(rows) == len(src)
    for r in rows:
        key = src[(r.topic, r.partition, r.offset)]
        if r.key_int is not None:
            assert r.key_int.to_bytes(4, "big", signed=True) == key
        elif r.key_text is not None:
            assert r.key_text.encode("utf-8") == key
        else:
            assert key is None or (r.topic in ("package-events", "user-updates") and len(key) != 4)


def test_reject_report(spark, odd):
    got = {(r.topic, r.reason): r.records for r in T.reject_report(spark, odd).collect()}
    from test_codec import json_model
    exp: dict = {}
    for e in brute.decoded_events(odd):
        if e["reason"]:
            exp[("package-events", e["reason"])] = exp.get(("package-events", e["reason"]), 0) + 1
    regs = brute.registry(odd)
    for table, topic in [("user_updates", "user-updates"), ("sample_data", "example-data")]:
        for r in brute.distinct_topic(odd, table):
            if table == "user_updates" and r["value"] is None:
                continue
            _f, _s, reason = plain_avro.decode(r["value"], regs.get(f"{topic}-value", {}))
            if reason:
                exp[(topic, reason)] = exp.get((topic, reason), 0) + 1
    for r in brute.distinct_topic(odd, "retry_data"):
        reason = json_model(r["value"])[3]
        if reason:
            exp[("retry-data", reason)] = exp.get(("retry-data", reason), 0) + 1
    assert got == exp


def test_schema_register(spark, sf0001):
    rows = {r.schema_id: (r.subject, r.version, r.schema_json) for r in T.schema_register(spark, sf0001).collect()}
    base = {sid: (subj, ver, text) for sid, subj, ver, text in
            brute.rows(sf0001, "schema_registry", "schema_id, subject, version, schema_json")}
    assert {k: v for k, v in rows.items() if k in base} == base
    added = {k: v for k, v in rows.items() if k not in base}
    assert list(added) == [max(base) + 1]
    subject, version, text = added[max(base) + 1]
    assert subject == "delivery-notifications-value" and version == 2
    assert json.loads(text)["fields"][-1] == {"name": "channel", "type": "string"}


def test_user_topic_rewrite_v1(spark, odd):
    rows = {(r.partition, r.offset): bytes(r.value) if r.value is not None else None
            for r in T.user_topic_rewrite_v1(spark, odd).collect()}
    regs = brute.registry(odd)["user-updates-value"]
    for r in brute.distinct_topic(odd, "user_updates"):
        out = rows[(r["partition"], r["offset"])]
        fields, sid, reason = plain_avro.decode(r["value"], regs)
        if reason is None and sid == 2:
            f1, s1, r1 = plain_avro.decode(out, {1: USER_V1})
            assert (s1, r1) == (1, None)
            assert f1 == {k: fields[k] for k in ("user_id", "user_name", "email", "notifications_enabled")}
        else:
            assert out == r["value"]


def test_json_topic_encode(spark, odd):
    rows = T.json_topic_encode(spark, odd).collect()
    schemas = brute.registry(odd)["example-data-value"]
    src = {(r["partition"], r["offset"]): r for r in brute.distinct_topic(odd, "sample_data")}
    decoded = 0
    for (p, o), r in src.items():
        fields, _s, reason = plain_avro.decode(r["value"], schemas)
        decoded += reason is None
    assert len(rows) == decoded
    for r in rows:
        fields, _s, _r = plain_avro.decode(src[(r.src_partition, r.src_offset)]["value"], schemas)
        name = fields["name"].replace("\\", "\\\\").replace('"', '\\"')
        exp = '{"id":%d,"name":"%s","description":"this is avro data"}' % (fields["id"], name)
        assert bytes(r.value).decode("utf-8", errors="surrogateescape") == exp
        assert r.type_header == "demo.model.ImportantData"


def test_schema_usage(spark, odd):
    got = {(r.topic, r.schema_id): (r.records, r.registered) for r in T.schema_usage(spark, odd).collect()}
    regs = brute.registry(odd)
    exp: dict = {}
    for table, topic in [("package_events", "package-events"), ("user_updates", "user-updates"),
                         ("sample_data", "example-data")]:
        for r in brute.distinct_topic(odd, table):
            v = r["value"]
            if v is not None and len(v) >= 5 and v[0] == 0:
                sid = int.from_bytes(v[1:5], "big")
                n, _ = exp.get((topic, sid), (0, None))
                exp[(topic, sid)] = (n + 1, sid in regs.get(f"{topic}-value", {}))
    assert got == exp


def test_delivered_by_user_topic(spark, odd):
    rows = T.delivered_by_user_topic(spark, odd).collect()
    exp = {(e["partition"], e["offset"]): e for e in brute.decoded_events(odd)
           if e["reason"] is None and e["event_type"] == "DELIVERED"}
    assert {(r.src_partition, r.src_offset) for r in rows} == set(exp)
    for r in rows:
        e = exp[(r.src_partition, r.src_offset)]
        assert bytes(r.key) == e["user_id"].to_bytes(4, "big", signed=True)
        assert bytes(r.value) == e["value"]


def test_written_topics_have_whole_envelopes(spark, odd, scratch):
    by_user, copy = os.path.join(scratch, "by-user"), os.path.join(scratch, "copy")
    T.delivered_by_user_topic(spark, odd, topic_dir=by_user)
    for label in ("first", "second", "second"):
        T.topic_publish(spark, odd, topic_dir=copy, label=label)
    for path in (by_user, copy):
        rows = TopicTable(spark, path).rows()
        whole = rows.where("topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL AND timestamp IS NOT NULL")
        assert rows.count() == whole.count() > 0
        # Offsets go on without gaps or repeats, also over several appends.
        ends = rows.groupBy("partition").agg(F.count("offset").alias("n"), F.countDistinct("offset").alias("d"),
                                             F.max("offset").alias("last")).collect()
        assert all(r.n == r.d == r.last + 1 for r in ends)
    assert rows.count() == 2 * len(brute.distinct_topic(odd, "retry_data"))
    per_key = TopicTable(spark, by_user).rows().groupBy("key").agg(F.countDistinct("partition").alias("n")).collect()
    assert per_key and all(r.n == 1 for r in per_key)


def test_partition_skew_report(spark, odd):
    got = {r.topic: (r.records, r.partitions, r.top_partition, r.top_key) for r in
           T.partition_skew_report(spark, odd).collect()}
    exp = {}
    for table in ["package_events", "user_updates", "sample_data", "retry_data"]:
        recs = brute.distinct_topic(odd, table)
        parts: dict = {}
        keys: dict = {}
        for r in recs:
            parts[r["partition"]] = parts.get(r["partition"], 0) + 1
            if r["key"] is not None:
                keys[r["key"].hex().upper()] = keys.get(r["key"].hex().upper(), 0) + 1
        top_p = max(parts.items(), key=lambda kv: (kv[1], -kv[0]))[0]
        top_k = max(keys.items(), key=lambda kv: (kv[1], kv[0]))[0] if keys else None
        exp[recs[0]["topic"]] = (len(recs), len(parts), top_p, top_k)
    assert got == exp


def test_bounded_read_scans_only_the_ranges_it_needs(spark):
    from logtable.operators.topics import first_ranges
    # Offsets with gaps and copies, over the ends of bitmap ranges.
    places = [(p, o) for p in (0, 2) for o in (0, 1, 5, 32767, 32768, 32769, 65536, 65537, 10**9, 10**12)]
    records = spark.createDataFrame(places + places[::3], "partition int, offset long")
    for n in range(1, 25):
        got = {tuple(r) for r in first_ranges(records, n).collect()}
        assert set(places[:n]) <= got <= set(places[:n + 5])
