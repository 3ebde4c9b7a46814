"""The schema registry table: (schema_id, subject, version, schema_json).

The schemas of the topics that a job uses come to the Spark driver, which
builds the decode and encode expressions from them. The rest of the registry
stays a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtable.functions.avro import AvroRecord, parse_schema

REGISTRY_DDL = "schema_id bigint, subject string, version int, schema_json string"


def subject_of(topic: str) -> str:
    """Registry subject of a topic's values."""
    return f"{topic}-value"


@dataclass(frozen=True)
class Schema:
    schema_id: int
    subject: str
    version: int
    schema_json: str

    @property
    def record(self) -> AvroRecord:
        return parse_schema(self.schema_json)


class Registry:
    """Driver-side view of some topics' schemas."""

    def __init__(self, schemas: list[Schema]):
        self.schemas = sorted(schemas, key=lambda s: s.schema_id)

    @classmethod
    def from_table(cls, df: DataFrame, topics: list[str]) -> "Registry":
        rows = (df.where(F.col("subject").isin([subject_of(t) for t in topics]))
                .select("schema_id", "subject", "version", "schema_json").collect())
        return cls([Schema(int(r.schema_id), r.subject, int(r.version), r.schema_json) for r in rows])

    def for_subject(self, subject: str) -> list[Schema]:
        return [s for s in self.schemas if s.subject == subject]

    def writers(self, topic: str) -> dict[int, AvroRecord]:
        """Writer schemas registered for a topic's values, by id (unsupported ones skipped)."""
        out = {}
        for s in self.for_subject(subject_of(topic)):
            try:
                out[s.schema_id] = s.record
            except ValueError:
                continue
        return out

    def first_version(self, topic: str) -> Schema:
        """The subject's version-1 schema: what the application's reader expects."""
        versions = sorted(self.for_subject(subject_of(topic)), key=lambda s: s.version)
        if not versions:
            raise KeyError(f"no schema registered for {subject_of(topic)}")
        return versions[0]


def canonical_schema(text: Column) -> Column:
    """Schema JSON in a canonical form (keys sorted, no white space), so texts
    that parse to equal JSON compare equal."""
    return F.to_json(F.parse_json(text))


def register_schemas(registry_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Register candidate schemas ``(ord, subject, schema_json)`` against the registry.

    A candidate whose parsed JSON equals a registered schema of its subject keeps
    that id. Others get ids after the greatest registered id, in candidate order
    ``ord``, and versions after their subject's greatest version. Returns the
    registry after registration; existing rows are unchanged.
    """
    known = registry_df.select("subject", canonical_schema(F.col("schema_json")).alias("canon"))
    fresh = (candidates.withColumn("canon", canonical_schema(F.col("schema_json")))
             .join(known, ["subject", "canon"], "left_anti")
             .dropDuplicates(["subject", "canon"]))
    max_id = registry_df.agg(F.max("schema_id")).first()[0] or 0
    versions = registry_df.groupBy("subject").agg(F.max("version").alias("max_version"))
    # Candidates are the handful of schemas one job writes; numbering them in one
    # ordered window is the registry's own serial step.
    by_order = Window.orderBy("ord")
    by_subject = Window.partitionBy("subject").orderBy("ord")
    added = fresh.join(versions, "subject", "left").select((F.lit(max_id) + F.row_number().over(by_order)).cast("bigint").alias("schema_id"),
                         "subject",
                         (F.coalesce("max_version", F.lit(0)) + F.row_number().over(by_subject)).cast("int").alias("version"),
                         "schema_json")
    return registry_df.select("schema_id", "subject", "version", "schema_json").unionByName(added)
