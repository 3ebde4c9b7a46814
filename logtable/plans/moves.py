"""Moving records between topics: to another cluster, or back to the end of their own topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.operators.topics import OFFSET_SPLIT
from logtable.plans.ingest import COMMIT_SCHEMA, DEFAULT_BACKOFF_MS, Listener, json_listener, json_records, run_listener
from logtable.plans.records import RETRY_DATA, Inputs
from logtable.plans.topic_jobs import ALL_TOPICS
from logtable.session import fresh_dir, materialize
from logtable.sources.commits import CommitTable, TopicTable
from logtable.sources.topics import distinct_records

PLACE = ["topic", "partition"]


def move_topic(source: DataFrame, target: TopicTable, label: str) -> DataFrame:
    """Append the distinct records of ``source`` to ``target``, in their order; they keep their partitions.

    Raises an error unless every partition has as many records as before.
    """
    moved = target.append(label, distinct_records(source, ["partition", "offset"]).withColumnRenamed("offset", "old_offset"),
                          ["old_offset"])
    old = source.groupBy("partition").agg(F.countDistinct("offset").alias("before"))
    new = moved.groupBy("partition").agg(F.count("*").alias("after"))
    wrong = old.join(new, "partition", "full").where("NOT before <=> after").take(3)
    if wrong:
        raise RuntimeError(f"partitions with other record counts after the move: {wrong}")
    return moved


def translate_positions(positions: DataFrame, moved: DataFrame, width: int = OFFSET_SPLIT) -> DataFrame:
    """``positions`` (topic, partition, old_position) with the ``new_position`` among moved records.

    That is the number of records before the old position, or 0 where the old
    position lies past the end of its partition or the partition is empty.

    Only the records of the offset range that a position falls into are
    compared with it; earlier ranges count by their last record.
    """
    in_range = F.floor(F.col("old_offset") / width)
    ranges = moved.groupBy(*PLACE, in_range.alias("range")).agg((F.max("offset") + 1).alias("next"),
                                                                 F.max("old_offset").alias("last"))
    asked = positions.select(*PLACE, "old_position").distinct().withColumn("own", F.floor(F.col("old_position") / width))
    earlier = (asked.join(ranges, PLACE, "left").groupBy(*PLACE, "old_position", "own")
               .agg(F.max(F.when(F.col("range") < F.col("own"), F.col("next"))).alias("earlier"), F.max("last").alias("last")))
    near = moved.select(*PLACE, in_range.alias("own"), "old_offset", "offset")
    within = (asked.join(near, [*PLACE, "own"]).where("old_offset < old_position")
              .groupBy(*PLACE, "old_position").agg((F.max("offset") + 1).alias("within")))
    found = earlier.join(within, [*PLACE, "old_position"], "left").select(
        *PLACE, "old_position", F.when(F.col("old_position") <= F.col("last") + 1,
                                       F.greatest("earlier", "within", F.lit(0))).otherwise(0).cast("bigint").alias("new_position"))
    return positions.join(found, [*PLACE, "old_position"])


def topic_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None, label: str = "moved") -> DataFrame:
    """Move all topics to where offsets start anew, and translate the position of every consumer group.

    ``out_dir`` gets a folder for each topic and, once all records are there,
    the groups' commits for the new topics. A group misses no record and reads none
    again; one whose position was past the end starts at the earliest record, as before.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "migration")
    moved = None
    for topic in ALL_TOPICS:
        new = move_topic(inputs.topic(topic), TopicTable(spark, os.path.join(out_dir, topic), "old_offset bigint"), label)
        places = new.select(*PLACE, "old_offset", "offset")
        moved = places if moved is None else moved.union(places)
    latest = F.max_by(F.struct("committed_offset", "commit_time", "metadata"), F.struct("commit_time", "committed_offset"))
    positions = (inputs.table("offset_commits").groupBy("group_id", *PLACE).agg(latest.alias("c"))
                 .select("group_id", *PLACE, F.col("c.committed_offset").alias("old_position"), "c.commit_time", "c.metadata"))
    translated = materialize(translate_positions(positions, moved), "positions")
    CommitTable(spark, os.path.join(out_dir, "commits"), COMMIT_SCHEMA).write(
        label, translated.withColumnRenamed("new_position", "committed_offset"))
    return translated.select("group_id", *PLACE, "old_position", "new_position")


def requeue(listener: Listener, source: DataFrame, topic: TopicTable) -> DataFrame:
    """Append the records in the listener's failure table to their own partitions of ``topic``, and empty the table.

    ``source`` has the records themselves. A call that broke off is continued by
    the next one, and no record is put back twice.
    """
    # The label tells which state of the table is put back.
    label = f"requeue-{len(listener.failures.commits())}"
    failed = listener.failures.current()
    records = (distinct_records(source, ["partition", "offset"]).join(failed.select("partition", "offset"), ["partition", "offset"])
               .withColumn("src_partition", F.col("partition")).withColumnRenamed("offset", "src_offset"))
    appended = topic.append(label, records, ["src_offset"])
    listener.failures.write(label, failed.limit(0))
    return appended


def failure_requeue(spark: SparkSession, data_dir: str, backoff_ms: float = DEFAULT_BACKOFF_MS,
                    work_dir: str | None = None) -> DataFrame:
    """Run the retrying listener, then put the records that the service never accepted back at the end of their topic.

    The topic is copied to ``work_dir/topic`` first, with its offsets; the
    source is only read. The listener meets the records again in its normal course.
    """
    inputs = Inputs(spark, data_dir)
    work_dir = work_dir or fresh_dir(spark, "requeue")
    source = inputs.topic(RETRY_DATA)
    listener = json_listener(inputs, os.path.join(work_dir, "listener"), backoff_ms)
    run_listener(listener, source, json_records)
    topic = TopicTable(spark, os.path.join(work_dir, "topic"), "src_partition int, src_offset bigint")
    topic.take_over("copy", distinct_records(source, ["partition", "offset"])
                    .withColumns({"src_partition": F.lit(None).cast("int"), "src_offset": F.lit(None).cast("bigint")}))
    return requeue(listener, source, topic).select("src_partition", "src_offset", "partition", "offset", "key", "value")
