"""Avro and JSON codecs and int keys, against fixed byte vectors and plain-Python models."""

from __future__ import annotations

import datetime as dt
import json

import brute
import plain_avro
from tables import EVENT, NOTIFICATION, SAMPLE, USER_V1, USER_V2

from pyspark.sql import functions as F

from logtable.functions.avro import decode_framed, encode_framed, parse_schema
from logtable.functions.binary import bytes_to_int_be, int_to_bytes_be
from logtable.plans import topic_jobs

# Avro bodies of known records as the Apache Avro Java library writes them (hex).
VECTORS = [
    (USER_V1, {"user_id": 123, "user_name": "john", "email": "john.doe@email.com", "notifications_enabled": False},
     "f601086a6f686e246a6f686e2e646f6540656d61696c2e636f6d00"),
    (EVENT, {"event_id": 1, "event_type": "DELIVERED", "package_id": 345, "user_id": 123},
     "021244454c495645524544b205f601"),
    (NOTIFICATION, {"user_id": 123, "email": "john.doe@email.com", "type": "DELIVERY"},
     "f601246a6f686e2e646f6540656d61696c2e636f6d1044454c4956455259"),
    (SAMPLE, {"id": 1, "name": "testing", "date": 1704067200000}, "020e74657374696e6780d08fa59863"),
    (SAMPLE, {"id": -2147483648, "name": "é", "date": -1}, "ffffffff0f04c3a901"),
]


def test_encode_matches_byte_vectors(spark):
    for schema_json, record, body in VECTORS:
        schema = parse_schema(schema_json)
        cols = {f.name: F.lit(record[f.name]) for f in schema.fields}
        if "date" in record:
            cols["date"] = F.timestamp_millis(F.lit(record["date"]))
        got = spark.range(1).select(encode_framed(9, schema, cols).alias("v")).first().v
        assert bytes(got).hex() == "0000000009" + body


def test_decode_byte_vectors_and_damage(spark):
    rows = []
    for i, (schema_json, record, body) in enumerate(VECTORS):
        rows.append((i, bytes.fromhex("00" + "00000009" + body)))
    schema = parse_schema(SAMPLE)
    values = [(0, bytes.fromhex("0000000009" + VECTORS[3][2])),
              (1, bytes.fromhex("0000000009" + VECTORS[4][2])),
              (2, bytes.fromhex("0100000009" + VECTORS[3][2])),   # wrong first byte
              (3, bytes.fromhex("0000000077" + VECTORS[3][2])),   # unknown schema id
              (4, bytes.fromhex("0000000009" + VECTORS[3][2][:-4])),  # cut short
              (5, bytes.fromhex("0000000009" + VECTORS[3][2] + "00")),  # trailing byte
              (6, None), (7, bytes.fromhex("0000"))]
    df = spark.createDataFrame(values, "i int, value binary")
    out = {r.i: r.s for r in decode_framed(df, "value", {9: schema}, schema, "s").select("i", "s").collect()}
    assert (out[0].id, out[0].name, out[0].reason) == (1, "testing", None)
    assert out[0].date == dt.datetime(2024, 1, 1)
    assert (out[1].id, out[1].name, out[1].reason) == (-2147483648, "é", None)
    assert out[1].date == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert [out[i].reason for i in range(2, 8)] == ["bad_magic", "unknown_schema", "bad_body", "bad_body",
                                                   "null_value", "bad_magic"]


def test_union_field_and_two_writers(spark):
    v1 = plain_avro.encode(1, USER_V1, {"user_id": 7, "user_name": "a", "email": "e", "notifications_enabled": True})
    v2n = plain_avro.encode(2, USER_V2, {"user_id": 8, "user_name": "b", "email": "f",
                                         "notifications_enabled": False, "phone": None})
    v2p = plain_avro.encode(2, USER_V2, {"user_id": 9, "user_name": "c", "email": "g",
                                         "notifications_enabled": True, "phone": "+1 555"})
    df = spark.createDataFrame([(0, v1), (1, v2n), (2, v2p), (3, v2p[:-2])], "i int, value binary")
    reader = parse_schema(USER_V1)
    out = {r.i: r.u for r in decode_framed(df, "value", {1: reader, 2: parse_schema(USER_V2)}, reader, "u")
           .select("i", "u").collect()}
    assert (out[0].user_id, out[0].schema_id, out[0].reason) == (7, 1, None)
    assert (out[1].user_id, out[1].notifications_enabled, out[1].schema_id) == (8, False, 2)
    assert (out[2].user_id, out[2].email, out[2].reason) == (9, "g", None)
    assert out[3].reason == "bad_body"


def test_int_keys_round_trip(spark):
    keys = [("0000007b", 123), ("fffffffe", -2), ("7fffffff", 2147483647), ("80000000", -2147483648)]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _ in keys] + [(b"\x01",), (None,)], "k binary")
    out = df.select(bytes_to_int_be(F.col("k")).alias("i")).collect()
    assert [r.i for r in out] == [v for _, v in keys] + [None, None]
    back = spark.createDataFrame([(v,) for _, v in keys], "i int").select(int_to_bytes_be(F.col("i")).alias("b"))
    assert [bytes(r.b).hex() for r in back.collect()] == [h for h, _ in keys]


def json_model(value: bytes | None):
    """The JSON decode rules, record by record: (id, name, description, reason)."""
    if value is None:
        return None, None, None, "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None, "not_json"
    if text.startswith("﻿"):
        text = text[1:]
    try:
        doc = json.loads(text)
    except ValueError:
        return None, None, None, "not_json"
    if not isinstance(doc, dict):
        return None, None, None, "not_object"
    raw = doc.get("id")
    if raw is None:
        rid = 0
    elif isinstance(raw, bool):
        rid = None
    elif isinstance(raw, int):
        rid = raw if -2**31 <= raw < 2**31 else None
    elif isinstance(raw, str) and raw.isascii() and raw.isdigit():
        rid = int(raw) if int(raw) < 2**31 else None
    else:
        rid = None
    if rid is None:
        return None, None, None, "bad_id"

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))
    return rid, text_of(doc.get("name")), text_of(doc.get("description")), None


def test_json_rules_on_made_up_values(spark):
    # Made-up JSON values covering each rule.
    values = [b'{"name":"a","x":1}', b'{"id":"7"}', b'{"id":1,"id":2,"name":"a","name":"b"}', b'{oops', b'', b'null', b'[1]', b'{"id":"n/a"}',
              b'{"id":99999999999}', '﻿{"id":3,"name":"é"}'.encode(), b'{"id":7.5}', None,
              b'{\n "id": 4,\n "description": null\n}', b'{"id":"-5"}', b'{"id": -5}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    from logtable.plans.records import important_data
    got = {r.i: (r.id, r.name, r.description, r.reason)
           for r in important_data(df.withColumn("key", F.lit(None).cast("binary"))).collect()}
    for i, v in enumerate(values):
        assert got[i] == json_model(v), (v, got[i])


def test_json_decode_matches_model_on_odd_rows(spark, odd):
    got = {(r.partition, r.offset): (r.id, r.name, r.description, r.reason)
           for r in topic_jobs.json_topic_decode(spark, odd).collect()}
    exp = {(r["partition"], r["offset"]): json_model(r["value"]) for r in brute.distinct_topic(odd, "retry_data")}
    assert got == exp


def test_avro_topics_decode_match_plain_reader(spark, odd):
    got = {(r.partition, r.offset): (r.event_id, r.event_type, r.package_id, r.user_id, r.reason)
           for r in topic_jobs.package_events_decode(spark, odd).collect()}
    exp = {}
    for e in brute.decoded_events(odd):
        exp[(e["partition"], e["offset"])] = (e.get("event_id"), e.get("event_type"), e.get("package_id"),
                                              e.get("user_id"), e["reason"])
    assert got == exp
    schemas = brute.registry(odd)["example-data-value"]
    got = {(r.partition, r.offset): (r.id, r.name, r.reason) for r in topic_jobs.sample_data_decode(spark, odd).collect()}
    for r in brute.distinct_topic(odd, "sample_data"):
        fields, _sid, reason = plain_avro.decode(r["value"], schemas)
        assert got[(r["partition"], r["offset"])] == ((fields or {}).get("id"), (fields or {}).get("name"), reason)


def test_schema_resolve_and_sample_dates(spark, odd):
    regs = brute.registry(odd)
    got = {(r.partition, r.offset): (r.user_key, r.writer_version, r.user_id, r.email, r.reason)
           for r in topic_jobs.schema_resolve(spark, odd).collect()}
    exp = {}
    for r in brute.distinct_topic(odd, "user_updates"):
        if r["value"] is None:
            continue
        fields, sid, reason = plain_avro.decode(r["value"], regs["user-updates-value"])
        version = {1: 1, 2: 2}.get(sid) if reason is None else None
        exp[(r["partition"], r["offset"])] = (brute.int_key(r["key"]), version, (fields or {}).get("user_id"),
                                              (fields or {}).get("email"), reason)
    assert got == exp
    schemas = regs["example-data-value"]
    dates = {(r.partition, r.offset): r.date for r in topic_jobs.sample_data_decode(spark, odd).collect()}
    for r in brute.distinct_topic(odd, "sample_data"):
        fields, _s, reason = plain_avro.decode(r["value"], schemas)
        want = None if reason else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=fields["date"])
        assert dates[(r["partition"], r["offset"])] == want


def test_varint_encoding_matches_plain_writer(spark):
    from hypothesis import given, settings, strategies as st, HealthCheck
    schema_json = ('{"type":"record","name":"R","fields":[{"name":"i","type":"int"},{"name":"l","type":"long"},'
                   '{"name":"s","type":"string"}]}')
    schema = parse_schema(schema_json)
    edge_ints = st.sampled_from([0, -1, 1, 63, 64, -64, -65, 2**31 - 1, -2**31])
    edge_longs = st.sampled_from([0, -1, 2**63 - 1, -2**63, 2**35, -2**35])

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(ints=st.lists(st.one_of(edge_ints, st.integers(-2**31, 2**31 - 1)), min_size=1, max_size=20),
           longs=st.lists(st.one_of(edge_longs, st.integers(-2**63, 2**63 - 1)), min_size=20, max_size=20))
    def check(ints, longs):
        rows = [(i, longs[k], "x" * (k * 7)) for k, i in enumerate(ints)]
        df = spark.createDataFrame(rows, "i int, l long, s string")
        cols = {"i": F.col("i"), "l": F.col("l"), "s": F.col("s")}
        got = [bytes(r.v) for r in df.select(encode_framed(1, schema, cols).alias("v")).collect()]
        assert got == [plain_avro.encode(1, schema_json, {"i": i, "l": l, "s": s}) for i, l, s in rows]
    check()


def test_varint_decoding_matches_plain_writer(spark):
    from hypothesis import given, settings, strategies as st, HealthCheck
    schema_json = ('{"type":"record","name":"R","fields":[{"name":"i","type":"int"},{"name":"l","type":"long"},'
                   '{"name":"s","type":"string"},{"name":"b","type":"boolean"},'
                   '{"name":"u","type":["null","string"]}]}')
    schema = parse_schema(schema_json)

    # Boundaries where a varint gains a byte, plus the extremes of each type.
    int_edges = st.sampled_from([0, -1, 63, -64, 64, -65, 8191, -8192, 2**31 - 1, -2**31])
    long_edges = st.sampled_from([2**55, 2**56, -2**56, 2**62, 2**63 - 1, -2**63, 36028797018963968])

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(recs=st.lists(st.tuples(st.one_of(int_edges, st.integers(-2**31, 2**31 - 1)),
                                   st.one_of(long_edges, st.integers(-2**63, 2**63 - 1)),
                                   st.text(max_size=300), st.booleans(), st.one_of(st.none(), st.text(max_size=20))),
                         min_size=1, max_size=20))
    def check(recs):
        values = [(k, plain_avro.encode(1, schema_json, {"i": i, "l": l, "s": s, "b": b, "u": u}))
                  for k, (i, l, s, b, u) in enumerate(recs)]
        df = spark.createDataFrame(values, "k int, value binary")
        out = {r.k: r.d for r in decode_framed(df, "value", {1: schema}, schema, "d").select("k", "d").collect()}
        for k, (i, l, s, b, u) in enumerate(recs):
            d = out[k]
            assert (d.i, d.l, d.s, d.b, d.u, d.reason) == (i, l, s, b, u, None)
    check()


def test_impossible_lengths_and_dates_are_bad_bodies(spark):
    # Made-up damage: a name of 2^63 - 1 bytes, and dates that no timestamp can hold.
    schema, head = parse_schema(SAMPLE), bytes.fromhex("0000000005") + b"\x02"
    endless = head + b"\xfe" + b"\xff" * 8 + b"\x01" + b"abc"
    values = [endless, *(plain_avro.encode(5, SAMPLE, {"id": 1, "name": "a", "date": d})
                         for d in (2 ** 63 - 1, -2 ** 63, 253402300800000, 0))]
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "n int, value binary")
    rows = decode_framed(df, "value", {5: schema}, schema, "r").orderBy("n").select("r.reason").collect()
    assert [r.reason for r in rows] == ["bad_body"] * 4 + [None]
