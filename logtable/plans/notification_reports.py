"""Reports on delivery notifications that should not have been sent, or not like this."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions.avro import UNKNOWN_SCHEMA, decode_framed, frame_prefix
from logtable.functions.time import utc_day
from logtable.operators.changelog import OFFSET_SPLIT
from logtable.operators.keyed import running_max, split_by_range
from logtable.operators.topics import producer_repeats
from logtable.plans.notifications import notifications
from logtable.plans.packages import decoded_distinct, spells_delivered
from logtable.plans.records import DELIVERED, PACKAGE_EVENTS, USER_UPDATES, Inputs, decode_avro_topic
from logtable.session import fresh_dir, materialize
from logtable.sources.commits import CommitTable
from logtable.sources.topics import distinct_records

EVENT = ["event_partition", "event_offset"]


def repeated_events(inputs: Inputs) -> DataFrame:
    """Positions of package events that a producer wrote again."""
    records = distinct_records(inputs.topic(PACKAGE_EVENTS).select("partition", "offset", "key", "value", "timestamp"),
                               ["partition", "offset"])
    return producer_repeats(records).select(F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"))


def premature_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications for packages that moved on afterwards, with the first such move.

    A move is a later event of the package, by offset, of any type but DELIVERED
    in any spelling. Events that a producer wrote again are no moves. Packages are
    scanned in slices of offsets, so one with very many events is not one task's work.
    """
    inputs = Inputs(spark, data_dir)
    # Decoded once, for the moves and for the notifications.
    events = materialize(decoded_distinct(inputs).select(
        F.col("partition").alias("event_partition"), F.col("offset").alias("event_offset"), "package_id", "event_type",
        "event_time", "user_id"), "decoded-events")
    delivered = F.col("event_type") == DELIVERED
    repeats = repeated_events(inputs).withColumn("again", F.lit(True))
    # From the last event to the first: the greatest negative offset so far is the nearest later move.
    back = -F.col("event_offset")
    moves = F.when(F.col("again").isNull() & ~spells_delivered(F.col("event_type")),
                   F.struct(back.alias("back"), F.col("event_type").alias("next_type"), F.col("event_time").alias("next_time")))
    rows = materialize(events.join(repeats, EVENT, "left").select(
        *EVENT, "package_id", back.alias("back"), moves.alias("move"), delivered.alias("delivered")), "package-moves")
    moved = running_max(rows, ["package_id", "event_partition"], ["back"], "move", "next",
                        split_by_range(F.col("back"), OFFSET_SPLIT), inclusive=False).where("delivered AND next IS NOT NULL")
    sent = notifications(inputs, events.where(delivered).select(*EVENT, "event_time", "user_id"))
    return sent.join(moved, EVENT).select(*EVENT, "notif_key", "email", "package_id", "next.next_type", "next.next_time")


def notification_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day with any: notifications sent again because a producer wrote the event again."""
    inputs = Inputs(spark, data_dir)
    sent = notifications(inputs).select(*EVENT, "notif_key", utc_day(F.col("event_time")).alias("day"))
    marked = sent.join(repeated_events(inputs).withColumn("again", F.lit(1)), EVENT, "left")
    return marked.groupBy("notif_key", "day").agg(F.count("*").alias("notifications"), F.count("again").alias("repeats")).where(
        "repeats > 0")


class RecoveredInputs(Inputs):
    """The same tables, but with topics in which rejected values have been recovered."""

    def __init__(self, inputs: Inputs, topics: dict[str, DataFrame]):
        super().__init__(inputs.spark, inputs.data_dir)
        self.topics = topics

    def topic(self, topic: str) -> DataFrame:
        return self.topics.get(topic, super().topic(topic))


def recover_values(inputs: Inputs, topic: str) -> DataFrame:
    """Distinct records of ``topic`` that don't decode for an unknown schema id: ``partition, offset, value``.

    ``value`` has the id of the one registered schema that fits the whole body, and is null if none does.
    """
    registry, raw = inputs.registry, inputs.topic(topic)
    unknown = decode_avro_topic(raw.select("partition", "offset", "value"), registry, topic, "rec").where(
        F.col("rec.reason") == UNKNOWN_SCHEMA)
    found = materialize(distinct_records(unknown.select("partition", "offset", "value"), ["partition", "offset"]), "unknown")
    fitting = []
    for number, (schema_id, writer) in enumerate(registry.writers(topic).items()):
        found = found.withColumn(f"as{number}", F.concat(frame_prefix(schema_id), F.expr("substring(value, 6)")))
        found = decode_framed(found, f"as{number}", {schema_id: writer}, writer, f"rec{number}")
        fitting.append(F.when(F.col(f"rec{number}.reason").isNull(), F.col(f"as{number}")))
    return materialize(found.select("partition", "offset", F.coalesce(*fitting, F.lit(None)).alias("value")), "recovered")


def unknown_schema_recovery(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """What an outage of the schema catalog did to notifications: those missing, changed or to be withdrawn.

    Values with an unknown schema id are recovered where a registered schema fits.
    Notifications are worked out without and with them, and compared. The table
    ``rejects`` in ``work_dir`` keeps the values that still don't decode.
    """
    inputs, work_dir = Inputs(spark, data_dir), work_dir or fresh_dir(spark, "schema-recovery")
    rejects = CommitTable(spark, os.path.join(work_dir, "rejects"), "topic string, partition int, offset bigint, reason string")
    place, topics, rejected, left = ["partition", "offset"], {}, None, None
    for topic in (PACKAGE_EVENTS, USER_UPDATES):
        raw, found = inputs.topic(topic), recover_values(inputs, topic).where("value IS NOT NULL")
        topics[topic] = materialize(raw.join(found.withColumnRenamed("value", "recovered"), place, "left").withColumn(
            "value", F.coalesce("recovered", "value")).select(*raw.columns), "recovered-topic")
        bad = distinct_records(decode_avro_topic(raw, inputs.registry, topic, "rec").where(
            "rec.reason IS NOT NULL AND value IS NOT NULL").select(F.lit(topic).alias("topic"), *place, "rec.reason"), place)
        still = bad.join(found, place, "left_anti").select(*bad.columns)
        rejected, left = (bad, still) if rejected is None else (rejected.union(bad), left.union(still))
    rejects.write("before", rejected)
    rejects.write("after", left)

    before = notifications(inputs).select(*EVENT, F.struct("notif_key", "user_id", "email").alias("old"))
    after = notifications(RecoveredInputs(inputs, topics)).select(*EVENT, F.struct("notif_key", "user_id", "email").alias("new"))
    change = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "withdrawn").when(
        F.col("old") != F.col("new"), "changed")
    return before.join(after, EVENT, "full").select(
        *EVENT, F.coalesce("new.notif_key", "old.notif_key").alias("notif_key"), change.alias("change"), "new.user_id",
        "new.email").where("change IS NOT NULL")
