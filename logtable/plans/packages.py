"""Jobs over decoded package events: status, journeys, latency, skew and audit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logtable.functions.time import utc_day
from logtable.plans.notifications import decoded_events, run_delivery_notifications
from logtable.plans.records import DELIVERED, Inputs
from logtable.session import fresh_dir
from logtable.sources.topics import distinct_records

_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Characters JSON and most formats call white space in ASCII: space, \t, \n, \v, \f, \r.
_ASCII_SPACE = "[\\x20\\x09\\x0A\\x0B\\x0C\\x0D]"


def decoded_distinct(inputs: Inputs) -> DataFrame:
    """Distinct package events that decode: partition, offset, package_key and event fields."""
    ev = decoded_events(inputs).where(F.col("reason").isNull())
    return distinct_records(ev.select("partition", "offset", "package_key", "event_id", "event_type",
                                      "package_id", "user_id", "event_time"), ["partition", "offset"])


def package_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package key, the latest event (by time, then offset) and the event count."""
    ev = decoded_distinct(Inputs(spark, data_dir)).where(F.col("package_key").isNotNull())
    latest = F.max_by(F.struct("event_type", "user_id", "event_id", "event_time"),
                      F.struct("event_time", "offset"))
    return (ev.groupBy("package_key").agg(latest.alias("l"), F.count("*").alias("events"))
            .select("package_key", "l.event_type", "l.user_id", "l.event_id",
                    F.col("l.event_time").alias("last_time"), "events"))


def journeys(inputs: Inputs) -> DataFrame:
    ev = decoded_distinct(inputs).where(F.col("package_key").isNotNull())
    delivered = F.col("event_type") == DELIVERED
    grouped = ev.groupBy("package_key").agg(
        F.min_by("user_id", F.struct("event_time", "offset")).alias("user_id"),
        F.min("event_time").alias("first_time"),
        F.min(F.when(delivered, F.col("event_time"))).alias("delivered_time"),
        F.count("*").alias("events"))
    hours = (F.unix_micros("delivered_time") - F.unix_micros("first_time")) / F.lit(3_600_000_000.0)
    return grouped.withColumn("hours_to_deliver", hours)


def package_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package: first seen, first delivered, number of events and hours to delivery."""
    return journeys(Inputs(spark, data_dir)).select("package_key", "user_id", "first_time", "delivered_time",
                                                    "events", "hours_to_deliver")


def delivery_latency_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of delivery: deliveries and approximate median and 90th percentile hours."""
    done = journeys(Inputs(spark, data_dir)).where(F.col("delivered_time").isNotNull())
    q = F.percentile_approx("hours_to_deliver", [0.5, 0.9], accuracy)
    return (done.groupBy(utc_day(F.col("delivered_time")).alias("day"))
            .agg(F.count("*").alias("deliveries"), q.alias("q"))
            .select("day", "deliveries", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def skewed_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users owning the most decoded package events, and their share of all.

    One grouped pass with a rollup gives both the per-user counts and the grand
    total; only the top rows and the total reach the final window.
    """
    ev = decoded_distinct(Inputs(spark, data_dir))
    counts = (ev.rollup("user_id").agg(F.count("*").alias("events"), F.grouping_id().alias("g")))
    top = (counts.orderBy(F.col("g").desc(), F.col("events").desc(), F.col("user_id").asc())
           .limit(n + 1))
    everything = Window.partitionBy()
    ranked = Window.partitionBy("g").orderBy(F.col("events").desc(), F.col("user_id").asc())
    with_total = top.withColumn("total", F.max(F.when(F.col("g") == 1, F.col("events"))).over(everything))
    return (with_total.where(F.col("g") == 0)
            .select(F.row_number().over(ranked).cast("int").alias("rank"), "user_id", "events",
                    (F.col("events") / F.col("total")).alias("share")))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only; other characters unchanged."""
    return F.translate(text, _LOWER, _LOWER.upper())


def ascii_trim(text: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def spells_delivered(event_type: Column) -> Column:
    """Whether an event type is DELIVERED but for case and white space around it."""
    return ascii_upper(ascii_trim(event_type)) == DELIVERED


def event_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event type spelling with its count, flagging near-misses of DELIVERED."""
    ev = decoded_distinct(Inputs(spark, data_dir))
    exact = F.col("event_type") == DELIVERED
    near = ~exact & spells_delivered(F.col("event_type"))
    return (ev.groupBy("event_type").agg(F.count("*").alias("events"))
            .select("event_type", "events", exact.alias("matches"), near.alias("near_delivered")))


def audit_tap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit line per decoded package event, as the notification job writes them into ``out_dir``.

    The numbers of decoded, delivered and notified records are observed while the
    job's rows flow, and lie in ``out_dir/counts``.
    """
    out_dir = out_dir or fresh_dir(spark, "delivery-notifications")
    run_delivery_notifications(Inputs(spark, data_dir), out_dir)
    return spark.read.schema("partition int, offset bigint, line string").parquet(os.path.join(out_dir, "audit"))


def processing_time(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """Each decoded package event stamped with the time the run processed it.

    ``clock`` replaces the wall clock (for example a fixed timestamp in checks).
    Embedded record times are kept as event_time and never used to drop a record.
    """
    ev = decoded_distinct(Inputs(spark, data_dir))
    stamp = clock if clock is not None else F.current_timestamp()
    return ev.select("partition", "offset", "event_time", stamp.alias("processed_at"))
