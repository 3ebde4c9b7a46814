"""The application's topics decoded into typed tables.

Four topics feed the delivery-notification application:

* ``package-events``: framed Avro ``PackageEvent(event_id, event_type, package_id, user_id)``,
  keyed by package id (4-byte int);
* ``user-updates``: the user changelog, framed Avro ``User(user_id, user_name, email,
  notifications_enabled)`` under version 1 or a version 2 that adds ``phone``; a null
  value deletes the user;
* ``example-data``: framed Avro ``SampleData(id, name, date)`` keyed by text;
* ``retry-data``: JSON ``ImportantData{id, name, description}`` keyed by text.

Each decoder keeps every row and says in ``reason`` why a value did not decode.
Values are always read with the subject's first schema version, which is the
record type the application is written against.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions import json as J
from logtable.functions.avro import AvroRecord, decode_framed, encode_framed
from logtable.functions.binary import bytes_to_int_be, utf8_text
from logtable.session import tune_session
from logtable.sources.registry import Registry
from logtable.sources.topics import (PACKAGE_EVENTS, RETRY_DATA, SAMPLE_DATA, USER_UPDATES,
                                     read_table, read_topic, spread_small_input)

DELIVERED = "DELIVERED"
NOTIFICATION_TYPE = "DELIVERY"
AVRO_DESCRIPTION = "this is avro data"
NOTIFICATIONS_TOPIC = "delivery-notifications"


class Inputs:
    """The tables of one data folder, with the schemas of the application's topics read once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        tune_session(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def topic(self, topic: str) -> DataFrame:
        return read_topic(self.spark, self.data_dir, topic)

    @cached_property
    def registry(self) -> Registry:
        return Registry.from_table(self.table("schema_registry"),
                                   [PACKAGE_EVENTS, USER_UPDATES, SAMPLE_DATA, NOTIFICATIONS_TOPIC])


def decode_avro_topic(raw: DataFrame, registry: Registry, topic: str, out: str = "rec",
                      reader: AvroRecord | None = None) -> DataFrame:
    """Add struct ``out`` (reader fields, schema_id, reason) decoded with the topic's schemas.

    The fields are those of ``reader``, by default of the first schema version.
    """
    reader = reader or registry.first_version(topic).record
    return decode_framed(spread_small_input(raw), "value", registry.writers(topic), reader, out)


def package_events(raw: DataFrame, registry: Registry) -> DataFrame:
    """Package events with the envelope kept: adds package_key, event fields, event_time, reason."""
    dec = decode_avro_topic(raw, registry, PACKAGE_EVENTS, "__pe")
    return dec.select(
        "*",
        bytes_to_int_be(F.col("key")).alias("package_key"),
        F.col("__pe.event_id").alias("event_id"),
        F.col("__pe.event_type").alias("event_type"),
        F.col("__pe.package_id").alias("package_id"),
        F.col("__pe.user_id").alias("user_id"),
        F.col("timestamp").alias("event_time"),
        F.col("__pe.reason").alias("reason"),
    ).drop("__pe")


def user_changelog(raw: DataFrame, registry: Registry) -> DataFrame:
    """User changelog records with the envelope kept.

    Adds user_key (4-byte key, null if not 4 bytes), writer_version, the four
    User fields, is_delete (null value) and reason (null for values and
    deletes; a reason for values that do not decode).
    """
    dec = decode_avro_topic(raw, registry, USER_UPDATES, "__u")
    versions = {s.schema_id: s.version for s in registry.for_subject(f"{USER_UPDATES}-value")}
    version_of = F.lit(None).cast("int")
    for sid, ver in versions.items():
        version_of = F.when(F.col("__u.schema_id") == sid, F.lit(ver)).otherwise(version_of)
    is_delete = F.col("value").isNull()
    return dec.select(
        "*",
        bytes_to_int_be(F.col("key")).alias("user_key"),
        F.when(F.col("__u.reason").isNull(), version_of).alias("writer_version"),
        F.col("__u.user_id").alias("user_id"),
        F.col("__u.user_name").alias("user_name"),
        F.col("__u.email").alias("email"),
        F.col("__u.notifications_enabled").alias("notifications_enabled"),
        is_delete.alias("is_delete"),
        F.when(~is_delete, F.col("__u.reason")).alias("reason"),
    ).drop("__u")


def usable_changelog(raw: DataFrame, registry: Registry) -> DataFrame:
    """Changelog records that take part in the user table: a 4-byte key and a
    value that decodes, or a null value (a delete)."""
    return (user_changelog(raw, registry)
            .where(F.col("user_key").isNotNull() & F.col("reason").isNull()))


def sample_records(raw: DataFrame, registry: Registry) -> DataFrame:
    """Sample records with the envelope kept: adds record_key, id, name, date, reason."""
    dec = decode_avro_topic(raw, registry, SAMPLE_DATA, "__s")
    return dec.select(
        "*",
        utf8_text(F.col("key")).alias("record_key"),
        F.col("__s.id").alias("id"),
        F.col("__s.name").alias("name"),
        F.col("__s.date").alias("date"),
        F.col("__s.reason").alias("reason"),
    ).drop("__s")


def important_data(raw: DataFrame) -> DataFrame:
    """JSON ImportantData records with the envelope kept: adds record_key, id, name,
    description and reason ('null_value', 'not_json', 'not_object', 'bad_id').

    The type header is ignored; the declared shape is always used. A missing or
    null id is 0, as for the primitive field it fills; unknown fields are ignored.
    """
    parsed = J.parse_objects(spread_small_input(raw), "value", "__j")
    obj = F.col("__j")
    parsed = parsed.withColumn("__j_id", F.when(F.col("__j_reason").isNull(), J.int_field(obj, "id")))
    reason = F.coalesce(F.col("__j_reason"), F.when(F.col("__j_id").isNull(), F.lit(J.BAD_ID)))
    parsed = parsed.withColumn("__j_r", reason)
    ok = F.col("__j_r").isNull()
    return parsed.select(
        *[c for c in raw.columns],
        utf8_text(F.col("key")).alias("record_key"),
        F.when(ok, F.col("__j_id")).alias("id"),
        F.when(ok, J.string_field(obj, "name")).alias("name"),
        F.when(ok, J.string_field(obj, "description")).alias("description"),
        F.col("__j_r").alias("reason"),
    )


def notification_value(registry: Registry, user_id: str = "user_id", email: str = "email",
                       type_col: str = "type"):
    """Framed Avro Notification value column, under the notification subject's first schema."""
    schema = registry.first_version(NOTIFICATIONS_TOPIC)
    return encode_framed(schema.schema_id, schema.record,
                         {"user_id": F.col(user_id), "email": F.col(email), "type": F.col(type_col)})


__all__ = ["Inputs", "package_events", "user_changelog", "usable_changelog", "sample_records",
           "important_data", "notification_value", "DELIVERED", "NOTIFICATION_TYPE",
           "AVRO_DESCRIPTION", "PACKAGE_EVENTS", "USER_UPDATES", "SAMPLE_DATA", "RETRY_DATA"]
