"""Delivery notifications: package events joined to the user as they were at the event.

For every package event whose type is exactly ``DELIVERED``, the user named by
the event is looked up as of the event's time (the changelog record with the
latest effective time at or before it) and a notification
``(user_id, email, 'DELIVERY')`` is emitted to the user's key. The user's
notification flag is not a filter. An event whose user has no record yet, or
whose user is deleted at that time, gives nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F

from logtable.functions.binary import int_to_bytes_be
from logtable.functions.time import utc_day
from logtable.operators.changelog import as_of_join
from logtable.operators.topics import assign_offsets, key_partition
from logtable.plans.records import (DELIVERED, NOTIFICATION_TYPE, NOTIFICATIONS_TOPIC, PACKAGE_EVENTS, Inputs,
                                    notification_value, package_events)
from logtable.plans.users import USER_FIELDS, current_users, stored_users, user_versions
from logtable.session import fresh_dir, materialize, write_table
from logtable.sources.commits import CommitTable, TopicTable
from logtable.sources.registry import Registry
from logtable.sources.topics import ENVELOPE_COLUMNS, distinct_records

NOTIFICATION_COLUMNS = ["event_partition", "event_offset", "event_time", "notif_key", "user_id",
                        "email", "type"]
NOTIFICATION_SCHEMA = ("event_partition int, event_offset bigint, event_time timestamp, notif_key int, user_id int, "
                       "email string, type string")
# Partitions of the notifications topic table.
NOTIFICATION_PARTITIONS = 12


def decoded_events(inputs: Inputs) -> DataFrame:
    """Package events with decoded fields; rows that did not decode keep a reason."""
    return package_events(inputs.topic(PACKAGE_EVENTS), inputs.registry)


def delivered_events(inputs: Inputs) -> DataFrame:
    """Distinct decoded events whose type is exactly DELIVERED (case and spaces matter)."""
    ev = decoded_events(inputs)
    rows = (ev.where(F.col("reason").isNull() & (F.col("event_type") == DELIVERED))
            .select(F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
                    "event_time", "user_id"))
    return distinct_records(rows, ["event_partition", "event_offset"])


def events_with_user_version(inputs: Inputs, events: DataFrame | None = None) -> DataFrame:
    """Every delivered event with the user version it sees (struct ``version``, or null).

    The decoded events and user versions are each read twice by the join, so
    both are materialized once rather than decoded again (``events``, when
    given, must already be a stored table).
    """
    versions = materialize(user_versions(inputs), "user-versions")
    if events is None:
        events = materialize(delivered_events(inputs), "delivered-events")
    return match_versions(events, versions)


def match_versions(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Delivered events with the user version of their time, as the struct ``version`` (or null)."""
    return as_of_join(events.withColumn("user_id_key", F.col("user_id")),
                      versions.withColumnRenamed("user_key", "user_id_key"), key="user_id_key", event_time="event_time",
                      version_time="effective_time", version_order=["offset", "partition"],
                      version_cols=["is_delete", *USER_FIELDS, "effective_time"])


def notifications(inputs: Inputs, events: DataFrame | None = None) -> DataFrame:
    """Notification rows: event position and time, the key (event user_id) and the
    stored user's id and email."""
    return notification_rows(events_with_user_version(inputs, events))


def notification_rows(matched: DataFrame) -> DataFrame:
    """One row per matched event whose user existed at its time."""
    return (matched.where(F.col("version").isNotNull() & ~F.col("version.is_delete"))
            .select("event_partition", "event_offset", "event_time",
                    F.col("user_id").alias("notif_key"),
                    F.col("version.user_id").alias("user_id"),
                    F.col("version.email").alias("email"),
                    F.lit(NOTIFICATION_TYPE).alias("type")))


def delivery_notifications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One notification per DELIVERED event, with the user as of the event's time.

    Runs the whole job into ``out_dir`` (a fresh folder by default) and returns
    the notification rows as written; see ``run_delivery_notifications``.
    """
    inputs = Inputs(spark, data_dir)
    return run_delivery_notifications(inputs, out_dir or fresh_dir(spark, "delivery-notifications"))


def audit_line(key_int: Column) -> Column:
    """'Event received: user-id=U, package-key=K, event-id=E, type=T' for a decoded event."""
    return F.concat(F.lit("Event received: user-id="), F.col("user_id").cast("string"),
                    F.lit(", package-key="), F.coalesce(key_int.cast("string"), F.lit("null")),
                    F.lit(", event-id="), F.col("event_id").cast("string"),
                    F.lit(", type="), F.col("event_type"))


def run_delivery_notifications(inputs: Inputs, out_dir: str) -> DataFrame:
    """The delivery-notification job, writing into ``out_dir``:

    * ``rejects``: package-event records whose value is null or does not decode,
      with the envelope and the reason;
    * ``audit``: one line per decoded event (before the DELIVERED filter);
    * ``rows``: the notification rows, partitioned by UTC day of the event;
    * ``topic``: the notifications topic table: 4-byte key, framed Avro value;
    * ``counts``: decoded, delivered and notified record counts, observed while
      the audit lines and rows were written.

    The package-event topic is decoded once and stored; every output reads that copy.
    """
    spark = inputs.spark
    decoded = materialize(distinct_records(
        decoded_events(inputs).select(*ENVELOPE_COLUMNS, "package_key", "event_id", "event_type", "user_id",
                                      "reason"), ["partition", "offset"]), "decoded-events")
    write_table(decoded.where(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason"), "rejects",
                path=os.path.join(out_dir, "rejects"))
    seen = Observation("package_events")
    audit = (decoded.where(F.col("reason").isNull())
             .observe(seen, F.count(F.lit(1)).alias("decoded"),
                      F.count(F.when(F.col("event_type") == DELIVERED, 1)).alias("delivered")))
    write_table(audit.select("partition", "offset", audit_line(F.col("package_key")).alias("line")), "audit",
                path=os.path.join(out_dir, "audit"))
    events = (decoded.where(F.col("reason").isNull() & (F.col("event_type") == DELIVERED))
              .select(F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
                      F.col("timestamp").alias("event_time"), "user_id"))
    rows_path = os.path.join(out_dir, "rows")
    sent = Observation("notifications")
    computed = notifications(inputs, events)
    write_by_day(computed.observe(sent, F.count(F.lit(1)).alias("notified")), rows_path)
    rows = read_by_day(spark, computed, rows_path)
    write_table(notification_topic_table(inputs, rows), "topic", path=os.path.join(out_dir, "topic"))
    # Counts gathered while the audit lines and the rows were written, without another pass.
    counts = {**seen.get, **sent.get}
    write_table(spark.createDataFrame([counts], "decoded bigint, delivered bigint, notified bigint"), "counts",
                path=os.path.join(out_dir, "counts"))
    return rows


def notification_topic_table(inputs: Inputs, rows: DataFrame, partitions: int = NOTIFICATION_PARTITIONS) -> DataFrame:
    """Notification rows as an envelope topic table: one key's records share a
    partition; offsets run 0, 1, 2, ... per partition in event-time order."""
    records = (rows.select(int_to_bytes_be(F.col("notif_key")).alias("key"),
                           notification_value(inputs.registry).alias("value"),
                           "event_time", "event_partition", "event_offset")
               .withColumn("partition", key_partition(F.col("key"), partitions)))
    numbered = assign_offsets(records, "partition", ["event_time", "event_partition", "event_offset"])
    return numbered.select("key", "value", F.lit(NOTIFICATIONS_TOPIC).alias("topic"), "partition", "offset",
                           F.col("event_time").alias("timestamp"), F.lit(0).alias("timestampType"),
                           F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))


def undelivered_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered events that gave no notification, and why: 'no_user' or 'deleted'."""
    matched = events_with_user_version(Inputs(spark, data_dir))
    reason = F.when(F.col("version").isNull(), F.lit("no_user")).otherwise(F.lit("deleted"))
    return (matched.where(F.col("version").isNull() | F.col("version.is_delete"))
            .select("event_partition", "event_offset", "user_id", "event_time", reason.alias("reason")))


def opted_out_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications sent while the user's notification flag was off."""
    matched = events_with_user_version(Inputs(spark, data_dir))
    return (matched.where(F.col("version").isNotNull() & ~F.col("version.is_delete")
                          & ~F.col("version.notifications_enabled"))
            .select("event_partition", "event_offset", F.col("user_id").alias("notif_key"),
                    F.col("version.email").alias("email"), "event_time"))


def delivered_with_current_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered events joined to the user's state after the whole changelog."""
    inputs = Inputs(spark, data_dir)
    # Stored, so that a user with very many events can be split in the join.
    users = materialize(current_users(inputs).select("user_key", F.col("user_id").alias("u_user_id"), "email"), "users")
    events = delivered_events(inputs)
    return (events.join(users, events.user_id == users.user_key, "inner")
            .select("event_partition", "event_offset", F.col("user_id").alias("notif_key"),
                    F.col("u_user_id").alias("user_id"), "email", F.lit(NOTIFICATION_TYPE).alias("type")))


def stale_address_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications whose address the user has since changed, or whose user is gone."""
    inputs = Inputs(spark, data_dir)
    sent = notifications(inputs)
    # Stored, so that a user with very many notifications can be split in the join.
    users = materialize(current_users(inputs).select("user_key", F.col("email").alias("current_email"),
                                                     F.lit(True).alias("present")), "users")
    joined = sent.join(users, sent.notif_key == users.user_key, "left")
    stale = F.col("present").isNull() | (F.col("email") != F.col("current_email"))
    return joined.where(stale).select("event_partition", "event_offset", "notif_key",
                                      F.col("email").alias("sent_email"), "current_email")


def notification_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: notifications sent, distinct users and distinct addresses."""
    rows = notifications(Inputs(spark, data_dir))
    return (rows.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count("*").alias("notifications"), F.countDistinct("notif_key").alias("users"),
                 F.countDistinct("email").alias("emails")))


def approx_daily_recipients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of distinct notified users (HyperLogLog++ sketch)."""
    rows = notifications(Inputs(spark, data_dir))
    return (rows.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("notif_key", rsd).cast("double").alias("approx_users")))


def top_notified_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most notifications (ties: smaller key first)."""
    counts = (notifications(Inputs(spark, data_dir)).groupBy("notif_key")
              .agg(F.count("*").alias("notifications")))
    top = counts.orderBy(F.col("notifications").desc(), F.col("notif_key").asc()).limit(n)
    w = Window.orderBy(F.col("notifications").desc(), F.col("notif_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "notif_key", "notifications")


def backfill_notifications_day(spark: SparkSession, data_dir: str, day: str = "2026-03-15",
                               out_dir: str | None = None) -> DataFrame:
    """Recompute one UTC day's notifications with the full user history before it.

    The day's rows replace only that day's partition of the day-partitioned
    notification rows in ``out_dir`` (other days are left as they are). Without
    ``out_dir`` the whole job first runs into a fresh folder, which is then
    backfilled. Returns the day's rows as written.
    """
    inputs = Inputs(spark, data_dir)
    if out_dir is None:
        out_dir = fresh_dir(spark, "delivery-notifications")
        run_delivery_notifications(inputs, out_dir)
    start = F.to_timestamp(F.lit(f"{day}T00:00:00Z"))
    events = delivered_events(inputs).where((F.col("event_time") >= start)
                                            & (F.col("event_time") < start + F.expr("INTERVAL 1 DAY")))
    rows = notifications(inputs, materialize(events, "delivered-events"))
    rows_path = os.path.join(out_dir, "rows")
    # The day's own folder is written, so a day without notifications replaces its old rows too.
    rows.write.mode("overwrite").parquet(os.path.join(rows_path, f"day={day}"))
    return (read_by_day(spark, rows, rows_path, with_day=True).where(F.col("day") == F.to_date(F.lit(day)))
            .select(*NOTIFICATION_COLUMNS))


def write_by_day(rows: DataFrame, path: str) -> None:
    """Write notifications partitioned by UTC day, replacing only the days present in ``rows``."""
    (rows.withColumn("day", utc_day(F.col("event_time")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_by_day(spark: SparkSession, rows: DataFrame, path: str, with_day: bool = False) -> DataFrame:
    """Read day-partitioned notification rows written by ``write_by_day``."""
    schema = rows.select(*NOTIFICATION_COLUMNS).schema.add("day", "date")
    table = spark.read.schema(schema).parquet(path)
    return table if with_day else table.select(*NOTIFICATION_COLUMNS)


def join_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered events joined to the user store loaded beforehand, which never changes."""
    inputs = Inputs(spark, data_dir)
    return snapshot_join(delivered_events(inputs), stored_users(inputs)).drop("event_time")


def snapshot_join(events: DataFrame, store: DataFrame) -> DataFrame:
    """Notification rows of delivered events whose user_id is in a user snapshot."""
    users = store.select("user_key", F.col("user_id").alias("s_user_id"), "email")
    return (events.join(users, events.user_id == users.user_key, "inner")
            .select("event_partition", "event_offset", "event_time", F.col("user_id").alias("notif_key"),
                    F.col("s_user_id").alias("user_id"), "email", F.lit(NOTIFICATION_TYPE).alias("type")))


def table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user values for every user id named by a decoded package event, misses shown."""
    inputs = Inputs(spark, data_dir)
    ev = decoded_events(inputs).where(F.col("reason").isNull())
    keys = ev.select(F.col("user_id").alias("user_key")).distinct()
    table = current_users(inputs).select("user_key", "user_name", "email", "notifications_enabled",
                                         F.lit(True).alias("found"))
    return (keys.join(table, "user_key", "left")
            .select("user_key", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "user_name", "email",
                    "notifications_enabled"))


def notifications_topic(spark: SparkSession, path: str) -> TopicTable:
    """The growing notifications topic in ``path``; each record keeps the position of its event."""
    return TopicTable(spark, path, "event_partition int, event_offset bigint")


def append_notifications(registry: Registry, rows: DataFrame, path: str, label: str) -> DataFrame:
    """Append stored notification rows to the topic in ``path``; returns the records.

    A user's notifications share a partition, in the order of event times. The
    same ``label`` appends only once.
    """
    records = rows.select(
        int_to_bytes_be(F.col("notif_key")).alias("key"), notification_value(registry).alias("value"),
        F.lit(NOTIFICATIONS_TOPIC).alias("topic"), F.col("event_time").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"), "event_partition", "event_offset")
    return notifications_topic(rows.sparkSession, path).append(
        label, records.withColumn("partition", key_partition(F.col("key"), NOTIFICATION_PARTITIONS)),
        ["timestamp", "event_partition", "event_offset"])


def publish_notifications(registry: Registry, rows: DataFrame, path: str, label: str) -> DataFrame:
    """Append stored notification rows to the topic in ``path``, with an audit line for each; returns the lines."""
    append_notifications(registry, rows, path, label)
    lines = CommitTable(rows.sparkSession, os.path.join(path, "audit"), "event_partition int, event_offset bigint, line string")
    return lines.write(label, rows.select("event_partition", "event_offset", F.concat(
        F.lit("Publishing notification: user-id="), F.col("notif_key").cast("string"), F.lit(", email="),
        F.col("email")).alias("line")))


def notification_topic_encode(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                              label: str = "all") -> DataFrame:
    """Every notification as a record of the notifications topic: 4-byte key and framed Avro value.

    The records are appended to the topic in ``topic_dir`` (a fresh one by default) and read back from there.
    """
    topic_dir = topic_dir or fresh_dir(spark, "notifications-topic")
    inputs = Inputs(spark, data_dir)
    publish_notifications(inputs.registry, materialize(notifications(inputs), "notifications"), topic_dir, label)
    return notifications_topic(spark, topic_dir).records.commit(label).select("event_partition", "event_offset", "key", "value")


def published_notifications_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit line per notification, written while the notifications are published to their topic."""
    inputs = Inputs(spark, data_dir)
    rows = materialize(notifications(inputs), "notifications")
    return publish_notifications(inputs.registry, rows, fresh_dir(spark, "notifications-topic"), "all")


def notification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notification, how old the user version it used was: the time between that
    version's effective time and the event, in hours. Large ages point at addresses
    that may be stale."""
    matched = events_with_user_version(Inputs(spark, data_dir))
    age = (F.unix_micros("event_time") - F.unix_micros("version.effective_time")) / F.lit(3_600_000_000.0)
    return (matched.where(F.col("version").isNotNull() & ~F.col("version.is_delete"))
            .select("event_partition", "event_offset", F.col("user_id").alias("notif_key"), "event_time",
                    F.col("version.effective_time").alias("version_time"), age.alias("age_hours")))
