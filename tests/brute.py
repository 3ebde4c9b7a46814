"""Brute-force, single-process models of the jobs, used as test oracles.

They read the Parquet tables with DuckDB, decode values with the plain Avro
reader and apply each rule record by record with dictionaries and sorting,
the most literal reading of the rules, without any of the library's plans.
"""

from __future__ import annotations

import bisect
import datetime as dt
import os

import duckdb

import plain_avro


def rows(data_dir: str, table: str, cols: str = "*") -> list[tuple]:
    path = os.path.join(data_dir, f"{table}.parquet")
    return duckdb.sql(f"SELECT {cols} FROM '{path}'").fetchall()


def registry(data_dir: str) -> dict[str, dict[int, str]]:
    out: dict[str, dict[int, str]] = {}
    for sid, subject, _version, text in rows(data_dir, "schema_registry",
                                             "schema_id, subject, version, schema_json"):
        out.setdefault(subject, {})[int(sid)] = text
    return out


def int_key(b: bytes | None) -> int | None:
    if b is None or len(b) != 4:
        return None
    return int.from_bytes(b, "big", signed=True)


def utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def distinct_topic(data_dir: str, table: str) -> list[dict]:
    seen = {}
    for key, value, topic, part, off, ts, ts_type, _headers in rows(
            data_dir, table, 'key, value, topic, "partition", "offset", "timestamp", timestampType, headers'):
        seen[(part, off)] = {"key": key, "value": value, "topic": topic, "partition": part,
                             "offset": off, "timestamp": utc(ts), "timestampType": ts_type}
    return list(seen.values())


def decoded_events(data_dir: str) -> list[dict]:
    schemas = registry(data_dir).get("package-events-value", {})
    out = []
    for r in distinct_topic(data_dir, "package_events"):
        fields, _sid, reason = plain_avro.decode(r["value"], schemas)
        out.append({**r, "reason": reason, **(fields or {})})
    return out


def changelog(data_dir: str) -> list[dict]:
    """Usable user records (4-byte key; decodable value or a delete) with effective time."""
    schemas = registry(data_dir).get("user-updates-value", {})
    by_key: dict[int, list[dict]] = {}
    for r in distinct_topic(data_dir, "user_updates"):
        k = int_key(r["key"])
        if k is None:
            continue
        if r["value"] is None:
            by_key.setdefault(k, []).append({**r, "user_key": k, "is_delete": True})
            continue
        fields, _sid, reason = plain_avro.decode(r["value"], schemas)
        if reason is not None:
            continue
        by_key.setdefault(k, []).append({**r, **fields, "user_key": k, "is_delete": False})
    out = []
    for k, recs in by_key.items():
        recs.sort(key=lambda x: (x["offset"], x["partition"]))
        running = None
        for rec in recs:
            running = rec["timestamp"] if running is None else max(running, rec["timestamp"])
            rec["effective_time"] = running
            out.append(rec)
    return out


def notifications(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """(notification rows, undelivered rows) by the as-of rule."""
    versions: dict[int, list[dict]] = {}
    for rec in changelog(data_dir):
        versions.setdefault(rec["user_key"], []).append(rec)
    for recs in versions.values():
        recs.sort(key=lambda x: (x["effective_time"], x["offset"], x["partition"]))
    sent, missed = [], []
    for e in decoded_events(data_dir):
        if e["reason"] is not None or e["event_type"] != "DELIVERED":
            continue
        recs = versions.get(e["user_id"], [])
        times = [r["effective_time"] for r in recs]
        i = bisect.bisect_right(times, e["timestamp"])
        if i == 0:
            missed.append((e["partition"], e["offset"], e["user_id"], e["timestamp"], "no_user"))
            continue
        v = recs[i - 1]
        if v["is_delete"]:
            missed.append((e["partition"], e["offset"], e["user_id"], e["timestamp"], "deleted"))
            continue
        sent.append((e["partition"], e["offset"], e["timestamp"], e["user_id"], v["user_id"],
                     v["email"], "DELIVERY"))
    return sent, missed


def current_users(data_dir: str) -> dict[int, dict]:
    last: dict[int, dict] = {}
    for rec in changelog(data_dir):
        k = rec["user_key"]
        if k not in last or (rec["offset"], rec["partition"]) > (last[k]["offset"], last[k]["partition"]):
            last[k] = rec
    return {k: r for k, r in last.items() if not r["is_delete"]}
