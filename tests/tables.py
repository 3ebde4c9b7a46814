"""Builders of small topic tables for tests.

Every record built here is made up for the tests; values are framed Avro
written with the plain reader/writer in ``plain_avro``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import plain_avro
from logtable.sources.topics import ENVELOPE

USER_V1 = ('{"type":"record","name":"User","namespace":"demo.avro","fields":[{"name":"user_id","type":"int"},'
           '{"name":"user_name","type":"string"},{"name":"email","type":"string"},'
           '{"name":"notifications_enabled","type":"boolean"}]}')
USER_V2 = ('{"type":"record","name":"User","namespace":"demo.avro","fields":[{"name":"user_id","type":"int"},'
           '{"name":"user_name","type":"string"},{"name":"email","type":"string"},'
           '{"name":"notifications_enabled","type":"boolean"},'
           '{"name":"phone","type":["null","string"],"default":null}]}')
EVENT = ('{"type":"record","name":"PackageEvent","namespace":"demo.avro","fields":[{"name":"event_id","type":"int"},'
         '{"name":"event_type","type":"string"},{"name":"package_id","type":"int"},{"name":"user_id","type":"int"}]}')
NOTIFICATION = ('{"type":"record","name":"Notification","namespace":"demo.avro","fields":[{"name":"user_id",'
                '"type":"int"},{"name":"email","type":"string"},{"name":"type","type":"string"}]}')
SAMPLE = ('{"type":"record","name":"SampleData","namespace":"demo.avro","fields":[{"name":"id","type":"int"},'
          '{"name":"name","type":"string"},{"name":"date","type":{"type":"long","logicalType":"timestamp-millis"}}]}')

REGISTRY_ROWS = [(1, "user-updates-value", 1, USER_V1), (2, "user-updates-value", 2, USER_V2),
                 (3, "package-events-value", 1, EVENT), (4, "delivery-notifications-value", 1, NOTIFICATION),
                 (5, "example-data-value", 1, SAMPLE)]


def int_key(k: int | None) -> bytes | None:
    return None if k is None else k.to_bytes(4, "big", signed=True)


def user_value(user_id, name, email, enabled, schema_id=1, phone=None) -> bytes:
    rec = {"user_id": user_id, "user_name": name, "email": email, "notifications_enabled": enabled}
    if schema_id == 2:
        rec["phone"] = phone
        return plain_avro.encode(2, USER_V2, rec)
    return plain_avro.encode(1, USER_V1, rec)


def event_value(event_id, event_type, package_id, user_id) -> bytes:
    return plain_avro.encode(3, EVENT, {"event_id": event_id, "event_type": event_type,
                                        "package_id": package_id, "user_id": user_id})


def envelope(topic: str, rows: list[tuple]) -> list[tuple]:
    """(key, value, partition, offset, timestamp) tuples as full envelope rows."""
    return [(k, v, topic, p, o, ts, 0, None) for k, v, p, o, ts in rows]


def write_folder(spark: SparkSession, folder: str, tables: dict[str, list[tuple]],
                 faults: list[tuple] | None = None, store: list[tuple] | None = None,
                 commits: list[tuple] | None = None) -> str:
    """Write topic tables (envelope rows by table name) plus a registry into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    topics = {"package_events": "package-events", "user_updates": "user-updates",
              "sample_data": "example-data", "retry_data": "retry-data"}
    for table, topic in topics.items():
        rows = envelope(topic, tables.get(table, []))
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame(REGISTRY_ROWS, "schema_id bigint, subject string, version int, schema_json string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "schema_registry.parquet"))
    spark.createDataFrame(faults or [], "topic string, partition int, offset bigint, fail_first int, error string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "sync_faults.parquet"))
    spark.createDataFrame(store or [], "key binary, value binary") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "user_store.parquet"))
    spark.createDataFrame(commits or [], "group_id string, topic string, partition int, committed_offset bigint, "
                                         "commit_time timestamp, metadata string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "offset_commits.parquet"))
    return folder
