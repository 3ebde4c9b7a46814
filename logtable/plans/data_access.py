"""Everything held on each user, to answer requests for access to personal data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions.binary import bytes_to_int_be
from logtable.operators.changelog import effective_times
from logtable.plans.notifications import decoded_events, match_versions, notification_rows
from logtable.plans.records import DELIVERED, PACKAGE_EVENTS, USER_UPDATES, Inputs, decode_avro_topic
from logtable.plans.users import USER_FIELDS, stored_users
from logtable.session import fresh_dir, materialize, write_table
from logtable.sources.registry import subject_of
from logtable.sources.topics import distinct_records

EXPORT_SCHEMA = ("user_key int, kind string, partition int, offset bigint, time timestamp, type string, event_id int, "
                 "package_id int, user_name string, email string, phone string, notifications_enabled boolean")


def user_data_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row for every item held on a user: profile versions, deletions, stored entry, events and notifications.

    Fields are as they were written, under whatever schema version. A profile
    without a key belongs to the user that it names.

    ``out_dir/items`` is sorted by user, so a filter on ``user_key`` reads only the
    parts of files where that user is. ``out_dir/undecodable`` lists the records that
    can't be read, with key and reason.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "user-data")
    place = ["partition", "offset"]
    newest = max(inputs.registry.for_subject(subject_of(USER_UPDATES)), key=lambda s: s.version).record
    updates = materialize(distinct_records(
        decode_avro_topic(inputs.topic(USER_UPDATES), inputs.registry, USER_UPDATES, "user", newest)
        .select(*place, "timestamp", "key", bytes_to_int_be(F.col("key")).alias("user_key"),
                F.col("value").isNull().alias("is_delete"), "user.*"), place), "user-updates")
    events = materialize(distinct_records(decoded_events(inputs).select(
        *place, "timestamp", "key", "event_type", "event_id", "package_id", "user_id", "reason"), place), "package-events")

    usable = updates.where("user_key IS NOT NULL AND (is_delete OR reason IS NULL)")
    versions = materialize(effective_times(usable.select("user_key", *place, "timestamp", "is_delete", *USER_FIELDS), "user_key"),
                           "user-versions")
    delivered = events.where((F.col("event_type") == DELIVERED) & F.col("reason").isNull()).select(
        F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"),
        F.col("timestamp").alias("event_time"), "user_id")
    sent = notification_rows(match_versions(delivered, versions))

    owner = F.when(F.col("key").isNull(), F.col("user_id")).otherwise(F.col("user_key"))
    kinds = {
        "profile": updates.where("NOT is_delete AND reason IS NULL").withColumn("user_key", owner).withColumnRenamed("timestamp", "time"),
        "deletion": updates.where("is_delete").select("user_key", *place, F.col("timestamp").alias("time")),
        "store": stored_users(inputs),
        "event": events.where("reason IS NULL").select(F.col("user_id").alias("user_key"), *place, F.col("timestamp").alias("time"),
                                                       F.col("event_type").alias("type"), "event_id", "package_id"),
        "notification": sent.select(F.col("notif_key").alias("user_key"), F.col("event_partition").alias("partition"),
                                    F.col("event_offset").alias("offset"), F.col("event_time").alias("time"), "type", "email"),
    }
    items = spark.createDataFrame([], EXPORT_SCHEMA)
    for kind, rows in kinds.items():
        held = rows.where("user_key IS NOT NULL").withColumn("kind", F.lit(kind))
        items = items.unionByName(held.select(*[c for c in items.columns if c in held.columns]), allowMissingColumns=True)

    unread = [rows.where(missing).select(F.lit(topic).alias("topic"), *place, "key", "reason") for topic, rows, missing in (
        (USER_UPDATES, updates, "NOT is_delete AND reason IS NOT NULL"), (PACKAGE_EVENTS, events, "reason IS NOT NULL"))]
    write_table(unread[0].union(unread[1]), "undecodable", path=os.path.join(out_dir, "undecodable"))
    return write_table(items.orderBy("user_key", "kind", *place), "items", path=os.path.join(out_dir, "items"))
