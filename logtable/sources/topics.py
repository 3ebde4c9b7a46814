"""Topic tables: message-topic exports in one envelope schema.

Each row is one delivered record: key and value bytes plus topic, partition,
offset, timestamp, timestampType and headers, as Spark's Kafka source gives
them. A record is named by (topic, partition, offset); an export may hold
exact copies of a record (re-deliveries), which count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

ENVELOPE_DDL = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, "
                "headers array<struct<key:string,value:binary>>")
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("headers", ArrayType(StructType([StructField("key", StringType()),
                                                 StructField("value", BinaryType())]))),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Topic names and the tables that hold their exports.
PACKAGE_EVENTS = "package-events"
USER_UPDATES = "user-updates"
SAMPLE_DATA = "example-data"
RETRY_DATA = "retry-data"
TOPIC_TABLES = {
    PACKAGE_EVENTS: "package_events",
    USER_UPDATES: "user_updates",
    SAMPLE_DATA: "sample_data",
    RETRY_DATA: "retry_data",
}


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A topic table in the envelope schema (batch)."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, TOPIC_TABLES[topic]))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the session's parallelism when it has fewer partitions.

    Used in front of the value decoders only: decoding is CPU work per record. A small table stored as one Parquet row
    group is read by one task; spreading it lets every core decode. A large
    table already has at least as many splits as cores and is left as it is,
    so at scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record id; exact copies count once.

    Copies are equal in every column, so any row stands for its id. Project the
    columns a job needs before calling this, so the shuffle carries only them.
    """
    cols = id_cols or [c for c in RECORD_ID if c in df.columns]
    return df.dropDuplicates(cols)
