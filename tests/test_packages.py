"""Jobs over decoded package events, against plain-Python models."""

from __future__ import annotations

import datetime as dt
import math

import brute

from pyspark.sql import functions as F

from logtable.plans import packages as P


def decoded(odd):
    return [e for e in brute.decoded_events(odd) if e["reason"] is None]


def test_latest_status_and_journey(spark, odd):
    groups: dict = {}
    for e in decoded(odd):
        k = brute.int_key(e["key"])
        if k is not None:
            groups.setdefault(k, []).append(e)
    got = {r.package_key: (r.event_type, r.user_id, r.event_id, r.last_time, r.events)
           for r in P.package_latest_status(spark, odd).collect()}
    exp = {}
    for k, evs in groups.items():
        last = max(evs, key=lambda e: (e["timestamp"], e["offset"]))
        exp[k] = (last["event_type"], last["user_id"], last["event_id"], last["timestamp"], len(evs))
    assert got == exp
    got = {r.package_key: (r.user_id, r.first_time, r.delivered_time, r.events, r.hours_to_deliver)
           for r in P.package_journey(spark, odd).collect()}
    for k, evs in groups.items():
        first = min(evs, key=lambda e: (e["timestamp"], e["offset"]))
        dts = [e["timestamp"] for e in evs if e["event_type"] == "DELIVERED"]
        d = min(dts) if dts else None
        hours = (d - first["timestamp"]).total_seconds() / 3600 if d else None
        g = got[k]
        assert g[:4] == (first["user_id"], first["timestamp"], d, len(evs))
        assert (g[4] is None and hours is None) or math.isclose(g[4], hours, abs_tol=1e-9)
    assert len(got) == len(groups)


def test_latency_quantiles_within_rank_tolerance(spark, odd):
    per_day: dict = {}
    for r in P.package_journey(spark, odd).where(F.col("delivered_time").isNotNull()).collect():
        per_day.setdefault(r.delivered_time.date(), []).append(r.hours_to_deliver)
    out = {r.day: r for r in P.delivery_latency_quantiles_approx(spark, odd).collect()}
    assert set(out) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert out[day].deliveries == n
        for q, got in ((0.5, out[day].p50_hours), (0.9, out[day].p90_hours)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (day, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_skewed_users(spark, odd):
    counts: dict = {}
    evs = decoded(odd)
    for e in evs:
        counts[e["user_id"]] = counts.get(e["user_id"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.user_id, r.events, r.share) for r in P.skewed_users(spark, odd).orderBy("rank").collect()]
    assert [(a, b, c) for a, b, c, _ in got] == [(i + 1, u, n) for i, (u, n) in enumerate(top)]
    for (_r, _u, n, share) in got:
        assert math.isclose(share, n / len(evs))


def test_event_type_variants(spark, odd):
    got = {r.event_type: (r.events, r.matches, r.near_delivered) for r in P.event_type_variants(spark, odd).collect()}
    counts: dict = {}
    for e in decoded(odd):
        counts[e["event_type"]] = counts.get(e["event_type"], 0) + 1
    ascii_space = " \t\n\x0b\x0c\r"

    def near(t):
        up = "".join(c.upper() if "a" <= c <= "z" else c for c in t.strip(ascii_space))
        return t != "DELIVERED" and up == "DELIVERED"
    assert got == {t: (n, t == "DELIVERED", near(t)) for t, n in counts.items()}


def test_audit_lines_and_observed_counts(spark, odd):
    lines = P.audit_tap(spark, odd)
    rows = {(r.partition, r.offset): r.line for r in lines.collect()}
    evs = decoded(odd)
    assert len(rows) == len(evs)
    for e in evs:
        k = brute.int_key(e["key"])
        exp = (f"Event received: user-id={e['user_id']}, package-key={'null' if k is None else k}, "
               f"event-id={e['event_id']}, type={e['event_type']}")
        assert rows[(e["partition"], e["offset"])] == exp


def test_processing_time_fixed_clock(spark, odd):
    fixed = F.lit(dt.datetime(2030, 1, 1)).cast("timestamp")
    rows = P.processing_time(spark, odd, clock=fixed).collect()
    assert len(rows) == len(decoded(odd))
    assert {r.processed_at for r in rows} == {dt.datetime(2030, 1, 1)}
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    live = P.processing_time(spark, odd).select("processed_at").distinct().collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert all(start <= r.processed_at <= end for r in live)
