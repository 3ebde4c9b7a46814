"""Tables that grow or change by commits, each of which counts once or not at all.

A commit is a folder that Spark has written completely; what a stopped attempt
leaves behind is never read. Every commit has a label, such as the number of the
micro-batch it comes from, and a label is committed only once: a batch that runs
again after a crash finds its commit and changes nothing. There is one writer at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from logtable.operators.topics import assign_offsets
from logtable.session import list_children, path_exists
from logtable.sources.topics import ENVELOPE


class CommitTable:
    """All commits of a folder, in their order: as one table, or the last of them as the current state."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> dict[str, str]:
        """The folder of each label, in the order of the commits."""
        found = {}
        for child in list_children(self.spark, self.path):
            name = re.fullmatch(r"\d{12}-(.+)\.[0-9a-f]{12}", child.rsplit("/", 1)[1])
            if name and path_exists(self.spark, f"{child}/_SUCCESS"):
                found[name[1]] = child
        return found

    def write(self, label: str, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` under ``label``, unless that is done already; gives back what is stored."""
        commits = self.commits()
        if label not in commits:
            last = max((int(p.rsplit("/", 1)[1][:12]) for p in commits.values()), default=-1)
            commits[label] = f"{self.path}/{last + 1:012d}-{label}.{uuid.uuid4().hex[:12]}"
            rows.select(*self.schema.names).write.parquet(commits[label])
        return self._read(commits[label])

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def commit(self, label: str) -> DataFrame | None:
        """The rows of one commit, or None if it isn't there."""
        path = self.commits().get(label)
        return self._read(path) if path else None

    def rows(self) -> DataFrame:
        """The rows of all commits."""
        return self._read(*self.commits().values())

    def current(self) -> DataFrame:
        """The rows of the last commit."""
        return self._read(*list(self.commits().values())[-1:])


class TopicTable:
    """A topic that grows: each append continues every partition's offsets without gaps.

    ``more`` names columns that are kept beside the envelope.
    """

    def __init__(self, spark: SparkSession, path: str, more: str = ""):
        schema = StructType(ENVELOPE.fields + (StructType.fromDDL(more).fields if more else []))
        self.records = CommitTable(spark, f"{path.rstrip('/')}/records", schema)
        self.ends = CommitTable(spark, f"{path.rstrip('/')}/ends", "partition int, end bigint")

    def append(self, label: str, records: DataFrame, order: list[str]) -> DataFrame:
        """Append ``records``, numbered in the given order within each partition; gives back what is stored.

        They have all columns of the table but ``offset``. The same label appends only once.
        """
        before, stored = self.ends.current(), self.records.commit(label)
        if stored is None:
            # One row for each partition of the topic.
            numbered = assign_offsets(records, "partition", order).join(F.broadcast(before), "partition", "left")
            stored = self.records.write(label, numbered.withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))))
        self._move_ends(label, before, stored)
        return stored

    def take_over(self, label: str, records: DataFrame) -> DataFrame:
        """Add ``records`` of another topic with the offsets that they have there; later appends continue from their ends."""
        before, stored = self.ends.current(), self.records.write(label, records)
        self._move_ends(label, before, stored)
        return stored

    def _move_ends(self, label: str, before: DataFrame, stored: DataFrame) -> None:
        ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        self.ends.write(label, before.union(ends).groupBy("partition").agg(F.max("end").alias("end")))

    def rows(self) -> DataFrame:
        return self.records.rows()


__all__ = ["CommitTable", "TopicTable"]
