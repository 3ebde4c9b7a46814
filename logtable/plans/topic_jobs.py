"""Jobs over the application's topic tables: decode, profile, re-encode and publish.

Each public function takes (spark, data_dir) and returns a DataFrame. Where a
job also writes (a typed table, a reject table, a new topic), a separate
``write_*`` function does the writing and returns what it wrote.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.functions import json as J
from logtable.functions.avro import encode_framed
from logtable.functions.binary import bytes_to_int_be, int_to_bytes_be, uint_be, utf8_bytes, utf8_text
from logtable.functions.time import utc_hour
from logtable.operators import topics as T
from logtable.operators.changelog import latest_per_key
from logtable.plans.records import (AVRO_DESCRIPTION, DELIVERED, PACKAGE_EVENTS, RETRY_DATA, SAMPLE_DATA,
                                    USER_UPDATES, Inputs, important_data, package_events, sample_records,
                                    user_changelog)
from logtable.session import fresh_dir, materialize, path_exists, write_table
from logtable.sources.commits import TopicTable
from logtable.sources.registry import register_schemas, subject_of
from logtable.sources.topics import ENVELOPE_COLUMNS, distinct_records

AVRO_TOPICS = [PACKAGE_EVENTS, USER_UPDATES, SAMPLE_DATA]
ALL_TOPICS = [PACKAGE_EVENTS, USER_UPDATES, SAMPLE_DATA, RETRY_DATA]
IMPORTANT_DATA_TYPE = "demo.model.ImportantData"
TYPE_HEADER = "__TypeId__"
PUBLISHED_TOPIC, BY_USER_TOPIC, BY_USER_PARTITIONS = "retry-data-copy", "delivered-by-user", 12


def all_topics(inputs: Inputs, topics: list[str] = ALL_TOPICS) -> DataFrame:
    """The given topic tables unioned (each row keeps its own topic name)."""
    out = None
    for t in topics:
        df = inputs.topic(t)
        out = df if out is None else out.unionByName(df)
    return out


# --------------------------------------------------------------------------- decoding

def package_events_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The package-event topic as a typed table, one row per distinct record, with reasons.

    Writes the typed table to ``out_dir/typed`` and the records that did not
    decode, with their envelope and reason, to ``out_dir/rejects``; returns the
    typed table as written.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "package-events-decode")
    dec = materialize(distinct_records(package_events(inputs.topic(PACKAGE_EVENTS), inputs.registry)
                                       .select(*ENVELOPE_COLUMNS, "package_key", "event_id", "event_type",
                                               "package_id", "user_id", "event_time", "reason"),
                                       ["partition", "offset"]), "decoded-events")
    write_table(dec.where(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason"), "rejects",
                path=os.path.join(out_dir, "rejects"))
    return write_table(dec.select("partition", "offset", "package_key", "event_id", "event_type", "package_id",
                                  "user_id", "event_time", "reason"), "typed", path=os.path.join(out_dir, "typed"))


def sample_data_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample topic as a typed table with millisecond timestamps, with reasons."""
    inputs = Inputs(spark, data_dir)
    dec = sample_records(inputs.topic(SAMPLE_DATA), inputs.registry)
    return distinct_records(dec.select("partition", "offset", "record_key", "id", "name", "date", "reason"),
                            ["partition", "offset"])


def json_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON topic as a typed table of id, name and description, with reasons."""
    dec = important_data(Inputs(spark, data_dir).topic(RETRY_DATA))
    return distinct_records(dec.select("partition", "offset", "record_key", "id", "name", "description",
                                       "reason"), ["partition", "offset"])


def schema_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user topic, written under several schema versions, read into version 1."""
    inputs = Inputs(spark, data_dir)
    ch = user_changelog(inputs.topic(USER_UPDATES), inputs.registry)
    return distinct_records(
        ch.where(F.col("value").isNotNull())
        .select("partition", "offset", "user_key", "writer_version", "user_id", "user_name", "email",
                "notifications_enabled", "reason"), ["partition", "offset"])


def decode_reasons(inputs: Inputs) -> DataFrame:
    """(topic, partition, offset, reason) for every record of the four topics; reason
    is null where the value decoded (a null user value is a delete, not a reject)."""
    reg = inputs.registry
    pe = package_events(inputs.topic(PACKAGE_EVENTS), reg).select("topic", "partition", "offset", "reason")
    us = user_changelog(inputs.topic(USER_UPDATES), reg).select("topic", "partition", "offset", "reason")
    sd = sample_records(inputs.topic(SAMPLE_DATA), reg).select("topic", "partition", "offset", "reason")
    rd = important_data(inputs.topic(RETRY_DATA)).select("topic", "partition", "offset", "reason")
    return pe.unionByName(us).unionByName(sd).unionByName(rd)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records per topic and reason, each record counted once."""
    reasons = decode_reasons(Inputs(spark, data_dir)).where(F.col("reason").isNotNull())
    return (distinct_records(reasons)
            .groupBy("topic", "reason").agg(F.count("*").alias("records")))


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writer schema ids carried by each Avro topic, whether registered, and when seen."""
    inputs = Inputs(spark, data_dir)
    reg = inputs.registry
    framed = all_topics(inputs, AVRO_TOPICS).where(
        (F.octet_length("value") >= 5) & (F.substring("value", 1, 1) == F.unhex(F.lit("00"))))
    rows = distinct_records(framed.select("topic", "partition", "offset", "timestamp",
                                          uint_be(F.col("value"), 2, 4).alias("schema_id")))
    registered = F.lit(False)
    for t in AVRO_TOPICS:
        ids = [s.schema_id for s in reg.for_subject(subject_of(t))]
        if ids:
            registered = F.when((F.col("topic") == t), F.col("schema_id").isin(ids)).otherwise(registered)
    return (rows.groupBy("topic", "schema_id")
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .select("topic", "schema_id", "records", registered.alias("registered"), "first_seen",
                    "last_seen"))


# --------------------------------------------------------------------------- profiling

def topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The package-event export with re-delivered copies removed."""
    return distinct_records(Inputs(spark, data_dir).topic(PACKAGE_EVENTS), ["partition", "offset"])


def topic_typed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys as typed values: 4-byte ints for package and user topics, UTF-8 text otherwise."""
    rows = distinct_records(all_topics(Inputs(spark, data_dir)).select("topic", "partition", "offset", "key"))
    int_topic = F.col("topic").isin(PACKAGE_EVENTS, USER_UPDATES)
    return rows.select("topic", "partition", "offset",
                       F.when(int_topic, bytes_to_int_be(F.col("key"))).alias("key_int"),
                       F.when(~int_topic, utf8_text(F.col("key"))).alias("key_text"))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, copies, offset range and gaps, times, null keys and values."""
    return T.partition_profile(all_topics(Inputs(spark, data_dir)))


def topic_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, value bytes and null values per topic per hour of record time."""
    rows = distinct_records(all_topics(Inputs(spark, data_dir)).select(
        "topic", "partition", "offset", "timestamp", F.octet_length("value").alias("size")))
    return (rows.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count("*").alias("records"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
                 F.count(F.when(F.col("size").isNull(), 1)).alias("null_values")))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records timestamped before a record appended earlier in the same partition."""
    rows = distinct_records(all_topics(Inputs(spark, data_dir)).select("topic", "partition", "offset",
                                                                         "timestamp"))
    return T.late_records(rows)


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package events a producer wrote twice: same key, value and timestamp at a later offset."""
    rows = distinct_records(Inputs(spark, data_dir).topic(PACKAGE_EVENTS), ["partition", "offset"])
    return T.producer_repeats(rows)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's lag per topic partition from its latest commit and the log end."""
    inputs = Inputs(spark, data_dir)
    positions = T.latest_positions(inputs.table("offset_commits"))
    ends = T.log_ends(all_topics(inputs).select("topic", "partition", "offset"))
    joined = positions.join(ends, ["topic", "partition"], "left")
    return joined.select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                         (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"))


def offsets_for_time(spark: SparkSession, data_dir: str, instant: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """Per package-event partition, the first offset at or after ``instant`` and its time."""
    rows = Inputs(spark, data_dir).topic(PACKAGE_EVENTS).select("partition", "offset", "timestamp")
    at = F.to_timestamp(F.lit(instant))
    first = F.min(F.when(F.col("timestamp") >= at, F.struct("offset", "timestamp")))
    return (rows.groupBy("partition").agg(first.alias("f"))
            .select("partition", F.col("f.offset").alias("offset"), F.col("f.timestamp").alias("timestamp")))


def changelog_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user topic as a compacted topic keeps it: the last record per (partition, key),
    written as a new topic table (the source is only read)."""
    raw = Inputs(spark, data_dir).topic(USER_UPDATES)
    cols = [c for c in raw.columns if c not in ("partition", "key")]
    compacted = (latest_per_key(raw.where(F.col("key").isNotNull()), ["partition", "key"], ["offset"], cols)
                 .select(*raw.columns))
    return write_table(compacted, "user-updates-compacted", path=out_dir)


# --------------------------------------------------------------------------- reading

def topic_bounded_read(spark: SparkSession, data_dir: str, n: int = 1000,
                       values_only: bool = False) -> DataFrame:
    """The first ``n`` distinct retry-topic records by (partition, offset); all if n <= 0."""
    rows = Inputs(spark, data_dir).topic(RETRY_DATA).select("partition", "offset", "key", "value")
    if n > 0:
        rows = T.first_ranges(rows, n)
    ordered = distinct_records(rows, ["partition", "offset"]).orderBy("partition", "offset")
    if n > 0:
        ordered = ordered.limit(n)
    return ordered.select("value") if values_only else ordered


def resume_group(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records of ``topic`` from the group's committed position in each partition.

    A partition with no commit, or whose position lies beyond its log end, is
    read from its earliest offset.
    """
    positions = (T.latest_positions(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
                 .select("partition", F.col("committed_offset").alias("position")))
    bounds = (records.groupBy("partition")
              .agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")))
    starts = (bounds.join(positions, "partition", "left")
              .select("partition",
                      F.when(F.col("position").isNull() | (F.col("position") > F.col("end")), F.col("first"))
                      .otherwise(F.col("position")).alias("start")))
    # One row per partition of the topic: its size is bounded by the partition count.
    return (records.join(F.broadcast(starts), "partition")
            .where(F.col("offset") >= F.col("start")).drop("start"))


def commits_after_read(read: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Commit rows after a read: one past the greatest offset read, per partition."""
    return (read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                    "committed_offset", F.current_timestamp().alias("commit_time"),
                    F.lit(None).cast("string").alias("metadata")))


def topic_resume(spark: SparkSession, data_dir: str, group_id: str = "json-listener",
                 commits_dir: str | None = None) -> DataFrame:
    """Resume the JSON listener's group on the retry topic from its committed positions.

    Commits written by earlier runs into ``commits_dir`` count too, and this
    run's new positions (one past the greatest offset read) are appended there,
    so a second run with no new records returns nothing.
    """
    inputs = Inputs(spark, data_dir)
    commits_dir = commits_dir or fresh_dir(spark, "json-listener-commits")
    commits = inputs.table("offset_commits").select("group_id", "topic", "partition", "committed_offset",
                                                    "commit_time", "metadata")
    if path_exists(spark, os.path.join(commits_dir, "_SUCCESS")):
        commits = commits.unionByName(spark.read.parquet(commits_dir))
    # What lies before the positions is left out first, so only the rest is moved to remove copies.
    records = resume_group(inputs.topic(RETRY_DATA).select("partition", "offset", "key", "value", "timestamp"),
                           commits, group_id, RETRY_DATA)
    read = materialize(distinct_records(records, ["partition", "offset"]), "resumed")
    commits_after_read(read, group_id, RETRY_DATA).write.mode("append").parquet(commits_dir)
    return read


# --------------------------------------------------------------------------- writing

def topic_publish(spark: SparkSession, data_dir: str, partitions: int = 4, topic_dir: str | None = None,
                  label: str = "all") -> DataFrame:
    """Append the distinct retry records to a new topic of ``partitions`` partitions.

    Records of one key land in one partition; offsets in each partition run
    0, 1, 2, ... in source order. Records without a key are spread by position.
    ``topic_dir`` holds the topic; it grows by one append for each ``label``.
    """
    rows = distinct_records(Inputs(spark, data_dir).topic(RETRY_DATA), ["partition", "offset"])
    src = rows.withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"}).withColumn(
        "topic", F.lit(PUBLISHED_TOPIC))
    target = F.when(F.col("key").isNotNull(), T.key_partition(F.col("key"), partitions)).otherwise(
        F.pmod(F.xxhash64("src_partition", "src_offset"), F.lit(partitions)).cast("int"))
    table = TopicTable(spark, topic_dir or fresh_dir(spark, "published-topic"), "src_partition int, src_offset bigint")
    return table.append(label, src.withColumn("partition", target), ["src_partition", "src_offset"]).select(
        "src_partition", "src_offset", "key", "value", "partition", "offset")


def delivered_by_user_topic(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """DELIVERED package events re-keyed by user id: the topic the user join reads, written to ``topic_dir``.

    One user's records share a partition, in the order of their times.
    """
    inputs = Inputs(spark, data_dir)
    ev = package_events(inputs.topic(PACKAGE_EVENTS), inputs.registry)
    kept = ev.where(F.col("reason").isNull() & (F.col("event_type") == DELIVERED))
    rekeyed = distinct_records(kept.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        int_to_bytes_be(F.col("user_id")).alias("key"), "value", F.lit(BY_USER_TOPIC).alias("topic"), "timestamp",
        "timestampType", "headers"), ["src_partition", "src_offset"])
    table = TopicTable(spark, topic_dir or fresh_dir(spark, "delivered-by-user"), "src_partition int, src_offset bigint")
    return table.append("all", rekeyed.withColumn("partition", T.key_partition(F.col("key"), BY_USER_PARTITIONS)),
                        ["timestamp", "src_partition", "src_offset"]).select(
        "src_partition", "src_offset", "key", "value", "timestamp")


def json_topic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample records re-published as compact JSON ImportantData with a type header."""
    inputs = Inputs(spark, data_dir)
    dec = sample_records(inputs.topic(SAMPLE_DATA), inputs.registry).where(F.col("reason").isNull())
    text = J.json_object([("id", J.json_int(F.col("id"))),
                          ("name", J.json_string(F.col("name"))),
                          ("description", J.json_string(F.lit(AVRO_DESCRIPTION)))])
    records = distinct_records(dec.select(F.col("partition").alias("src_partition"),
                                          F.col("offset").alias("src_offset"), "key",
                                          utf8_bytes(text).alias("value"),
                                          F.lit(IMPORTANT_DATA_TYPE).alias("type_header")),
                               ["src_partition", "src_offset"])
    # Each written record carries the type header, as a JSON producer sets it.
    written = write_table(with_type_header(records), "important-data-json")
    return written.select("src_partition", "src_offset", "key", "value", "type_header")


def with_type_header(df: DataFrame) -> DataFrame:
    """Envelope headers holding the ``__TypeId__`` header from column type_header."""
    return df.withColumn("headers", F.array(F.struct(F.lit(TYPE_HEADER).alias("key"),
                                                     utf8_bytes(F.col("type_header")).alias("value"))))


def user_topic_rewrite_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user topic with every version-2 value re-encoded under version 1."""
    inputs = Inputs(spark, data_dir)
    reg = inputs.registry
    v1 = reg.first_version(USER_UPDATES)
    ch = user_changelog(inputs.topic(USER_UPDATES), reg)
    rewrite = F.col("reason").isNull() & F.col("writer_version").isNotNull() & (F.col("writer_version") != v1.version)
    encoded = encode_framed(v1.schema_id, v1.record, {f.name: F.col(f.name) for f in v1.record.fields})
    rewritten = distinct_records(ch.withColumn("value", F.when(rewrite, encoded).otherwise(F.col("value"))).select(
        *ENVELOPE_COLUMNS), ["partition", "offset"])
    return write_table(rewritten, "user-updates-v1").select("partition", "offset", "key", "value", "timestamp")


def schema_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the notification schemas a job is about to write.

    The candidates are the registered notification schema itself and a copy
    with an added ``channel`` string field; equal schemas keep their id.
    """
    inputs = Inputs(spark, data_dir)
    current = inputs.registry.first_version("delivery-notifications")
    extended = json.loads(current.schema_json)
    extended["fields"] = extended["fields"] + [{"name": "channel", "type": "string"}]
    candidates = spark.createDataFrame(
        [(0, current.subject, current.schema_json), (1, current.subject, json.dumps(extended))],
        "ord int, subject string, schema_json string")
    return register_schemas(inputs.table("schema_registry"), candidates)


# --------------------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the jobs above return, over the same
# tables registered as views under their table names. Tests run them with
# DuckDB and compare the rows with the Spark jobs.

_ALL_TOPICS_SQL = """(SELECT * FROM package_events UNION ALL SELECT * FROM user_updates
                     UNION ALL SELECT * FROM sample_data UNION ALL SELECT * FROM retry_data)"""

_DISTINCT_ALL_SQL = f"""(SELECT * FROM {_ALL_TOPICS_SQL}
                        QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)"""

TOPIC_DEDUP_SQL = """
SELECT * FROM package_events
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
"""

PARTITION_STATS_SQL = f"""
WITH per_record AS (
  SELECT topic, "partition", "offset", count(*) AS n, max(key IS NULL::INT) AS null_key,
         max((value IS NULL)::INT) AS null_value, min("timestamp") AS ts
  FROM {_ALL_TOPICS_SQL} GROUP BY topic, "partition", "offset")
SELECT topic, "partition", count(*) AS records, sum(n) - count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       min(ts) AS min_time, max(ts) AS max_time,
       sum((null_key = 1)::INT) AS null_keys, sum(null_value) AS null_values
FROM per_record GROUP BY topic, "partition"
"""

TOPIC_THROUGHPUT_HOURLY_SQL = f"""
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour,
       count(*) AS records, coalesce(sum(octet_length(value)), 0) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM {_DISTINCT_ALL_SQL} GROUP BY ALL
"""

LATE_RECORDS_SQL = f"""
WITH scanned AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM {_DISTINCT_ALL_SQL})
SELECT topic, "partition", "offset", "timestamp",
       epoch_ms(before) - epoch_ms("timestamp") AS lateness_ms
FROM scanned WHERE "timestamp" < before
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT * FROM package_events QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1)
SELECT a."partition", a."offset", min(b."offset") AS first_offset
FROM d a JOIN d b
  ON a."partition" = b."partition" AND a.key IS NOT DISTINCT FROM b.key AND a.value = b.value
 AND a."timestamp" = b."timestamp" AND b."offset" < a."offset"
GROUP BY a."partition", a."offset"
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM {_ALL_TOPICS_SQL} GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.log_end_offset,
       e.log_end_offset - p.committed_offset AS lag
FROM pos p LEFT JOIN ends e USING (topic, "partition")
"""

OFFSETS_FOR_TIME_SQL = """
SELECT "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS "offset",
       arg_min("timestamp", "offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS "timestamp"
FROM package_events GROUP BY "partition"
"""

CHANGELOG_COMPACT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers FROM user_updates
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
"""

TOPIC_BOUNDED_READ_SQL = """
SELECT "partition", "offset", key, value FROM retry_data
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
ORDER BY "partition", "offset" LIMIT 1000
"""

TOPIC_RESUME_SQL = """
WITH d AS (SELECT * FROM retry_data QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1),
pos AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
        FROM offset_commits WHERE group_id = 'json-listener' AND topic = 'retry-data' GROUP BY ALL),
bounds AS (SELECT "partition", min("offset") AS first, max("offset") + 1 AS "end" FROM d GROUP BY ALL),
starts AS (SELECT b."partition", CASE WHEN p.position IS NULL OR p.position > b."end" THEN b.first
                                      ELSE p.position END AS start
           FROM bounds b LEFT JOIN pos p USING ("partition"))
SELECT d."partition", d."offset", d.key, d.value, d."timestamp"
FROM d JOIN starts s USING ("partition") WHERE d."offset" >= s.start
"""


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: distinct records, partitions, the largest partition and its share,
    and the most frequent non-null key (hex) and its share, to size scan splits.

    Counts per partition and per key are grouped aggregations that combine
    before their shuffles; only one row per topic reaches the final join.
    """
    rows = distinct_records(all_topics(Inputs(spark, data_dir)).select("topic", "partition", "offset", "key"))
    per_partition = rows.groupBy("topic", "partition").agg(F.count("*").alias("n"))
    per_key = rows.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count("*").alias("n"))
    partitions = (per_partition.groupBy("topic")
                  .agg(F.sum("n").alias("records"), F.count("*").alias("partitions"),
                       F.max_by("partition", F.struct("n", F.col("partition") * -1)).alias("top_partition"),
                       F.max("n").alias("top_partition_records")))
    keys = (per_key.groupBy("topic")
            .agg(F.max_by(F.hex("key"), F.struct("n", F.hex("key"))).alias("top_key"),
                 F.max("n").alias("top_key_records")))
    joined = partitions.join(keys, "topic", "left")
    return joined.select("topic", F.col("records").cast("bigint").alias("records"), "partitions", "top_partition",
                         (F.col("top_partition_records") / F.col("records")).alias("top_partition_share"),
                         "top_key", (F.col("top_key_records") / F.col("records")).alias("top_key_share"))
