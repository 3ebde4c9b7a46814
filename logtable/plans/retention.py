"""How long data on users is kept: erasing deleted users, and shortening the changelog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions.binary import bytes_to_int_be
from logtable.operators.changelog import effective_times, latest_per_key
from logtable.plans.notifications import append_notifications, delivered_events, match_versions, notification_rows
from logtable.plans.records import USER_UPDATES, Inputs, user_changelog
from logtable.plans.users import USER_FIELDS
from logtable.session import fresh_dir, materialize, write_table
from logtable.sources.commits import CommitTable
from logtable.sources.topics import ENVELOPE, ENVELOPE_COLUMNS, distinct_records

# Records that take part in the user table: a key, and a value that decodes or is null.
USABLE = "user_key IS NOT NULL AND reason IS NULL"


def stored_changelog(inputs: Inputs) -> DataFrame:
    """All distinct changelog records, whole and decoded, stored once."""
    return materialize(distinct_records(user_changelog(inputs.topic(USER_UPDATES), inputs.registry),
                                        ["partition", "offset"]), "changelog-records")


def user_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None, label: str = "first") -> DataFrame:
    """Changelog, user store and notifications without the personal data of deleted users; one row per record left.

    A user is erased if their last record is a delete. The deletes themselves
    stay, so the user table does not change. A value belongs to the user in its
    key, or without a key to the user it names; one that has neither stays.

    The three tables are written to ``out_dir`` under ``label``. They are one
    version, which is complete once ``out_dir/complete`` has that label too, with
    the number of erased users. A run that broke off is continued.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "erasure")
    records = stored_changelog(inputs)
    usable = records.where(USABLE)
    erased = materialize(latest_per_key(usable, ["user_key"], ["offset", "partition"], ["is_delete"])
                         .where("is_delete").select(F.col("user_key").alias("owner")), "erased-users")

    owner = F.when(F.col("value").isNotNull(), F.when(F.col("key").isNull(), F.col("user_id")).otherwise(F.col("user_key")))
    changelog = CommitTable(spark, os.path.join(out_dir, "changelog"), ENVELOPE).write(
        label, records.withColumn("owner", owner).join(erased, "owner", "left_anti"))
    store = CommitTable(spark, os.path.join(out_dir, "store"), "key binary, value binary").write(
        label, inputs.table("user_store").withColumn("owner", bytes_to_int_be(F.col("key"))).join(erased, "owner", "left_anti"))

    # The events see the users as they were, so erased users don't change what others were sent.
    versions = materialize(effective_times(usable.select("user_key", "partition", "offset", "timestamp", "is_delete",
                                                         *USER_FIELDS), "user_key"), "user-versions")
    sent = notification_rows(match_versions(materialize(delivered_events(inputs), "delivered-events"), versions))
    left = materialize(sent.join(erased, sent.notif_key == erased.owner, "left_anti"), "notifications")
    notifications = append_notifications(inputs.registry, left, os.path.join(out_dir, "notifications"), label)

    CommitTable(spark, os.path.join(out_dir, "complete"), "erased_users bigint").write(
        label, erased.agg(F.count("*").alias("erased_users")))
    none = F.lit(None)
    return (changelog.select(F.lit("changelog").alias("source"), "partition", "offset", "key", "value")
            .union(store.select(F.lit("store"), none.cast("int"), none.cast("bigint"), "key", "value"))
            .union(notifications.select(F.lit("notifications"), "event_partition", "event_offset", "key", "value")))


def changelog_trim(spark: SparkSession, data_dir: str, instant: str = "2026-03-15T00:00:00Z",
                   out_dir: str | None = None) -> DataFrame:
    """The user changelog without what no event from ``instant`` on can see any more, as a new topic table.

    Of each user, the last version that holds at ``instant`` stays, and all that
    follows it. Records without a key go. Deletes and values that don't decode
    are kept like others, but only usable records make earlier ones superfluous.
    """
    records = stored_changelog(Inputs(spark, data_dir))
    versions = effective_times(records.where(USABLE).select("user_key", "partition", "offset", "timestamp"), "user_key")
    # Stored, so that a user with very many records can be split in the join.
    needed = materialize(versions.where(F.col("effective_time") <= F.to_timestamp(F.lit(instant)))
                         .groupBy("user_key").agg(F.max("offset").alias("first_needed")), "needed-versions")
    left = (records.where("key IS NOT NULL").join(needed, "user_key", "left")
            .where("first_needed IS NULL OR offset >= first_needed"))
    return write_table(left.select(*ENVELOPE_COLUMNS), "trimmed-changelog", path=out_dir)
