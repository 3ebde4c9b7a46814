"""Operators over topic tables in the envelope schema.

Positions, log ends, lag, late records, producer repeats, per-partition
profiles and publishing to a new topic with gap-free offsets. A topic
partition can be as large as a whole topic, so no operator here puts a
partition into one task: ordered scans go by offset range and offsets are
assigned from a global sort plus a small table of per-task counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtable.operators.keyed import running_max, split_by_range
from logtable.session import materialize

# Offsets per scan slice when a scan runs along a partition in offset order.
OFFSET_SPLIT = 100_000


def latest_positions(commits: DataFrame) -> DataFrame:
    """A consumer group's position per (group_id, topic, partition): the
    committed offset of the latest commit by time (ties: the greater offset)."""
    latest = F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(latest.alias("committed_offset")))


def log_ends(records: DataFrame) -> DataFrame:
    """One past the greatest offset per (topic, partition)."""
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end_offset")))


def first_ranges(records: DataFrame, n: int) -> DataFrame:
    """A part of ``records`` that holds the first ``n`` distinct ones by (partition, offset), and not many more.

    Distinct offsets are counted in bitmaps, one for each range of 32,768
    offsets, so no record is moved. No range is empty, so the first ``n`` ranges
    are enough to find the one where record ``n`` lies; the scan stops there.
    """
    counts = (records.groupBy("partition", F.bitmap_bucket_number("offset").alias("range"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("n"))
              .orderBy("partition", "range").limit(n))
    so_far = F.sum("n").over(Window.orderBy("partition", "range").rowsBetween(Window.unboundedPreceding, 0))
    cut = counts.withColumn("so_far", so_far).where(F.col("so_far") >= n).orderBy("partition", "range").first()
    if cut is None:
        return records
    # Range r ends with offset 32,768 * r.
    return records.where((F.col("partition") < cut["partition"])
                         | ((F.col("partition") == cut["partition"]) & (F.col("offset") <= cut["range"] * 32768)))


def late_records(records: DataFrame, split_width: int = OFFSET_SPLIT) -> DataFrame:
    """Records whose timestamp is older than a record at a smaller offset of the
    same (topic, partition), with the lateness in whole milliseconds."""
    scanned = running_max(records.select("topic", "partition", "offset", "timestamp"),
                          ["topic", "partition"], ["offset"], "timestamp", "__before",
                          split_by_range(F.col("offset"), split_width), inclusive=False)
    late = scanned.where(F.col("timestamp") < F.col("__before"))
    return late.select("topic", "partition", "offset", "timestamp",
                       (F.unix_millis("__before") - F.unix_millis("timestamp")).alias("lateness_ms"))


def producer_repeats(records: DataFrame) -> DataFrame:
    """Records a producer wrote again: same key (null equals null), same non-null
    value and same timestamp as a record at a smaller offset of the partition.

    The first offset of each (partition, key, value, timestamp) group comes from a
    grouped minimum, which combines partially before its shuffle; the join back
    matches each record to its single group row, so a large group of copies is
    split by the adaptive skew-join handling rather than held in one task.
    """
    rows = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", "key", "value", "timestamp",
        F.xxhash64("key", "value").alias("__h"))
    firsts = (rows.groupBy("partition", "__h", "key", "value", "timestamp")
              .agg(F.min("offset").alias("first_offset")))
    joined = rows.alias("r").join(
        firsts.alias("f"),
        (F.col("r.partition") == F.col("f.partition")) & (F.col("r.__h") == F.col("f.__h"))
        & F.col("r.key").eqNullSafe(F.col("f.key")) & (F.col("r.value") == F.col("f.value"))
        & (F.col("r.timestamp") == F.col("f.timestamp")))
    return (joined.where(F.col("r.offset") > F.col("f.first_offset"))
            .select(F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
                    F.col("f.first_offset").alias("first_offset")))


def partition_profile(rows: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, copies, offset range and gaps,
    time range and null keys/values over distinct records."""
    per_record = (rows.groupBy("topic", "partition", "offset")
                  .agg(F.count("*").alias("n"),
                       F.max(F.col("key").isNull().cast("int")).alias("null_key"),
                       F.max(F.col("value").isNull().cast("int")).alias("null_value"),
                       F.min("timestamp").alias("timestamp")))
    return (per_record.groupBy("topic", "partition")
            .agg(F.count("*").alias("records"),
                 (F.sum("n") - F.count("*")).alias("copies"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("min_time"),
                 F.max("timestamp").alias("max_time"),
                 F.sum("null_key").alias("null_keys"),
                 F.sum("null_value").alias("null_values"))
            .withColumn("offset_gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "copies", "first_offset", "last_offset",
                    "offset_gaps", "min_time", "max_time",
                    F.col("null_keys").cast("bigint").alias("null_keys"),
                    F.col("null_values").cast("bigint").alias("null_values")))


def assign_offsets(df: DataFrame, partition: str, order: list[str], out: str = "offset") -> DataFrame:
    """Number the rows of each ``partition`` value 0, 1, 2, ... in ``order``.

    The rows are range-sorted by (partition, order) across many tasks and
    written once with their task number and position, so they are fixed; a table of row counts per
    (task, partition), at most tasks x partitions rows, gives each task its
    starting offset. No partition is ever gathered into one task.
    """
    ordered = materialize(df.orderBy(partition, *order)
                          .withColumn("__task", F.spark_partition_id())
                          .withColumn("__row", F.monotonically_increasing_id()), "numbered")
    counts = (ordered.groupBy("__task", partition)
              .agg(F.count("*").alias("__n"), F.min("__row").alias("__first_row")))
    before = Window.partitionBy(partition).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__base", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per (task, partition): bounded by the task count, not by the data.
    numbered = ordered.join(F.broadcast(starts.select("__task", partition, "__base", "__first_row")),
                            ["__task", partition])
    return (numbered.withColumn(out, (F.col("__base") + F.col("__row") - F.col("__first_row")).cast("bigint"))
            .drop("__task", "__row", "__base", "__first_row"))


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a record key: a hash of the bytes modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
