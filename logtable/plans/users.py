"""The user table and its history, built from the user changelog topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions.binary import bytes_to_int_be, int_to_bytes_be
from logtable.functions.time import utc_day
from logtable.operators.changelog import (OFFSET_SPLIT, effective_times, latest_per_key, next_effective_time,
                                          upsert)
from logtable.operators.keyed import next_value, split_by_range
from logtable.plans.records import Inputs, USER_UPDATES, user_changelog, usable_changelog
from logtable.functions.avro import decode_framed, encode_framed
from logtable.session import fresh_dir, materialize, write_table
from logtable.sources.topics import distinct_records

USER_FIELDS = ["user_id", "user_name", "email", "notifications_enabled"]


def changelog_records(inputs: Inputs) -> DataFrame:
    """Distinct usable changelog records: user_key, partition, offset, timestamp,
    is_delete and the four User fields (null for deletes)."""
    ch = usable_changelog(inputs.topic(USER_UPDATES), inputs.registry)
    return distinct_records(ch.select("user_key", "partition", "offset", "timestamp", "is_delete",
                                      *USER_FIELDS), ["partition", "offset"])


def user_versions(inputs: Inputs) -> DataFrame:
    """Changelog records with their effective time (running greatest timestamp per key)."""
    return versions_of(changelog_records(inputs))


def versions_of(records: DataFrame) -> DataFrame:
    """Distinct changelog records with their effective time.

    The scan reads them twice (split summaries, then rows), so they are stored once.
    """
    return effective_times(materialize(records, "user-changelog"), "user_key")


def current_users(inputs: Inputs) -> DataFrame:
    """The user table after the whole changelog: the last record per key by offset,
    keys whose last record is a delete left out."""
    winners = latest_per_key(changelog_records(inputs), ["user_key"], ["offset", "partition"],
                             ["is_delete", *USER_FIELDS, "offset", "timestamp"])
    return (winners.where(~F.col("is_delete"))
            .select("user_key", *USER_FIELDS, F.col("offset").alias("last_offset"),
                    F.col("timestamp").alias("updated_at")))


def user_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current value per user key, deletes applied (one row per live key).

    Writes the snapshot to ``out_dir/snapshot`` and the changelog records that
    were not used (null key or a key that is not 4 bytes; values that do not
    decode), with a reason, to ``out_dir/rejects``; returns the snapshot as written.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "user-table")
    ch = user_changelog(inputs.topic(USER_UPDATES), inputs.registry)
    reason = F.when(F.col("user_key").isNull(), F.lit("bad_key")).otherwise(F.col("reason"))
    write_table(distinct_records(ch.where(reason.isNotNull()).select("partition", "offset", "key", "value",
                                                                     reason.alias("reason")),
                                 ["partition", "offset"]), "rejects", path=os.path.join(out_dir, "rejects"))
    return write_table(current_users(inputs), "snapshot", path=os.path.join(out_dir, "snapshot"))


def deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose current state is deleted: when, and how many value records they had."""
    records = changelog_records(Inputs(spark, data_dir))
    summary = (records.groupBy("user_key")
               .agg(F.max_by(F.struct("is_delete", "timestamp"), F.struct("offset", "partition")).alias("w"),
                    F.count(F.when(~F.col("is_delete"), 1)).alias("versions")))
    return (summary.where(F.col("w.is_delete"))
            .select("user_key", F.col("w.timestamp").alias("deleted_at"), "versions"))


def user_table_as_of(spark: SparkSession, data_dir: str, instant: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """The user table as it stood at ``instant``: per key, the last record whose
    effective time is at or before it, if that record is a value."""
    versions = user_versions(Inputs(spark, data_dir))
    at = F.to_timestamp(F.lit(instant))
    state = latest_per_key(versions.where(F.col("effective_time") <= at), ["user_key"],
                           ["offset", "partition"], ["is_delete", *USER_FIELDS, "effective_time"])
    return (state.where(~F.col("is_delete"))
            .select("user_key", *USER_FIELDS, F.col("effective_time").alias("valid_since")))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user, deletes included, with the span it was current."""
    versions = user_versions(Inputs(spark, data_dir))
    spans = next_effective_time(versions, "user_key")
    return spans.select("user_key", "offset", F.col("is_delete").alias("is_deleted"), *USER_FIELDS,
                        F.col("effective_time").alias("valid_from"), "valid_to")


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog records whose 4-byte key differs from the user_id inside the value."""
    inputs = Inputs(spark, data_dir)
    ch = user_changelog(inputs.topic(USER_UPDATES), inputs.registry)
    rows = ch.where(F.col("user_key").isNotNull() & F.col("reason").isNull() & ~F.col("is_delete")
                    & (F.col("user_id") != F.col("user_key")))
    return distinct_records(rows.select("partition", "offset", "user_key",
                                        F.col("user_id").alias("value_user_id"), "timestamp"),
                            ["partition", "offset"])


def stored_users(inputs: Inputs) -> DataFrame:
    """The user store snapshot: user_key and the four User fields (values read as schema 1)."""
    store = inputs.table("user_store")
    schema = inputs.registry.first_version(USER_UPDATES)
    dec = decode_framed(store, "value", {schema.schema_id: schema.record}, schema.record, "__s")
    return dec.select(bytes_to_int_be(F.col("key")).alias("user_key"),
                      *[F.col(f"__s.{c}").alias(c) for c in USER_FIELDS])


def user_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog's winning record per key to the stored snapshot."""
    inputs = Inputs(spark, data_dir)
    winners = latest_per_key(changelog_records(inputs), ["user_key"], ["offset", "partition"],
                             ["is_delete", *USER_FIELDS])
    snapshot = stored_users(inputs).withColumn("source", F.lit("store"))
    changes = winners.withColumn("source", F.lit("changelog"))
    # A new snapshot folder each run: the stored snapshot is only read, and the
    # same inputs give the same rows.
    return write_table(upsert(snapshot, changes, ["user_key"], F.col("is_delete")), "user-snapshot")


def table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored users (expected) with the current user table (actual)."""
    inputs = Inputs(spark, data_dir)
    expected = stored_users(inputs)
    actual = current_users(inputs).select("user_key", F.lit(True).alias("present"),
                                          *[F.col(c).alias(f"a_{c}") for c in USER_FIELDS])
    joined = expected.join(actual, "user_key", "left")
    same = F.lit(True)
    for c in USER_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"a_{c}"))
    status = (F.when(F.col("present").isNull(), F.lit("missing"))
              .when(~same, F.lit("differs")).otherwise(F.lit("match")))
    return joined.select("user_key", status.alias("status"), F.col("email").alias("expected_email"),
                         F.col("a_email").alias("actual_email"))


def user_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table in the store's binary form: 4-byte key, framed Avro value."""
    inputs = Inputs(spark, data_dir)
    schema = inputs.registry.first_version(USER_UPDATES)
    value = encode_framed(schema.schema_id, schema.record, {c: F.col(c) for c in USER_FIELDS})
    return current_users(inputs).select(int_to_bytes_be(F.col("user_key")).alias("key"), value.alias("value"))


def user_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of effective time: users created (a key's first record is a value),
    deleted (delete records) and restored (a value record right after a delete).

    The record following each delete comes from a split scan per key, so a key
    with a long history is still read slice by slice.
    """
    versions = user_versions(Inputs(spark, data_dir)).select(
        "user_key", "offset", "partition", "is_delete", "effective_time",
        F.struct("is_delete", "effective_time").alias("kind_at"))
    with_next = next_value(versions, ["user_key"], ["offset", "partition"], "kind_at", "next",
                           split_by_range(F.col("offset"), OFFSET_SPLIT))
    firsts = (versions.groupBy("user_key")
              .agg(F.min_by(F.col("kind_at"), F.struct("offset", "partition")).alias("first"))
              .where(~F.col("first.is_delete"))
              .select(utc_day(F.col("first.effective_time")).alias("day"), F.lit("created").alias("kind")))
    deletes = (with_next.where(F.col("is_delete"))
               .select(utc_day(F.col("effective_time")).alias("day"), F.lit("deleted").alias("kind")))
    restores = (with_next.where(F.col("is_delete") & F.col("next").isNotNull() & ~F.col("next.is_delete"))
                .select(utc_day(F.col("next.effective_time")).alias("day"), F.lit("restored").alias("kind")))
    counted = firsts.unionByName(deletes).unionByName(restores).groupBy("day").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("created", "deleted", "restored")])
    return counted.select("day", "created", "deleted", "restored")
