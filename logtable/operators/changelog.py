"""Changelog tables: latest value per key, effective times, versions and as-of joins.

A changelog is a topic whose records are successive values of a key; a null
value deletes the key and a later value brings it back. Records of a key are
ordered by offset. Because producer timestamps are not ordered by offset, a
record's *effective time* is the greatest timestamp among it and the key's
earlier records, so the last write in offset order still wins in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtable.operators.keyed import (SPLIT, carry_last, next_value, running_max, split_by_range,
                                      split_by_time)

# Width of an offset split: no scan task holds more than this many offsets of one key.
OFFSET_SPLIT = 100_000
# Length of a time split for as-of joins (seconds): a hot key's events are
# scanned in slices of this length.
TIME_SPLIT_SECONDS = 900


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: ``cols`` of the row that is greatest in ``order``.

    A grouped ``max_by`` aggregates partially before the shuffle, so a hot key
    reaches the final aggregation as one partial row per input partition.
    """
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("__winner")).select(*keys, "__winner.*")


def effective_times(changelog: DataFrame, key: str, ts: str = "timestamp",
                    order: tuple[str, ...] = ("offset", "partition"), out: str = "effective_time",
                    split_width: int = OFFSET_SPLIT) -> DataFrame:
    """Add ``out``: the running greatest ``ts`` of the key in offset order."""
    return running_max(changelog, [key], list(order), ts, out,
                       split_by_range(F.col(order[0]), split_width))


def next_effective_time(changelog: DataFrame, key: str, eff: str = "effective_time",
                        order: tuple[str, ...] = ("offset", "partition"), out: str = "valid_to",
                        split_width: int = OFFSET_SPLIT) -> DataFrame:
    """Add ``out``: the effective time of the key's next record (null for the last)."""
    return next_value(changelog, [key], list(order), eff, out,
                      split_by_range(F.col(order[0]), split_width))


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str,
               version_time: str, version_order: list[str], version_cols: list[str],
               out: str = "version", split_seconds: int = TIME_SPLIT_SECONDS) -> DataFrame:
    """Attach to every event the last version of its key at the event's time.

    ``versions`` has one row per changelog record: ``key``, an effective time
    ``version_time`` that never decreases along ``version_order`` within a key,
    and payload ``version_cols`` (include a delete flag to see deletes). An
    event sees the greatest version (by time, then ``version_order``) whose time
    is at or before the event time; a version at exactly the event time counts.
    All event rows are kept; ``out`` is null when the key has no version yet.

    Plan: events and versions are unioned and scanned by a window partitioned by
    (key, time split), so no task holds more than one slice of a hot key. A
    split whose events come before any version of that split reads the last
    version of the key's earlier splits, injected as a leading carry row; those
    carries come from a table of one row per (key, split). Nothing pairs events
    with versions, so work grows linearly with both inputs.
    """
    vstruct = F.struct(*[F.col(c) for c in version_cols])
    ev = events.withColumn(SPLIT, split_by_time(F.col(event_time), split_seconds))
    vs = versions.withColumn(SPLIT, split_by_time(F.col(version_time), split_seconds))

    order_struct = F.struct(F.col(version_time), *[F.col(c) for c in version_order])
    last_in_split = (vs.groupBy(key, SPLIT)
                     .agg(F.max_by(vstruct, order_struct).alias("__last"))
                     .withColumn("__need", F.lit(False)))
    needed = (ev.select(key, SPLIT).distinct()
              .withColumn("__need", F.lit(True)))
    summary = (last_in_split.unionByName(needed, allowMissingColumns=True)
               .groupBy(key, SPLIT)
               .agg(F.max("__need").alias("__need"), F.first("__last", ignorenulls=True).alias("__last")))
    carries = (carry_last(summary, [key], "__last")
               .where(F.col("__need") & F.col("carry").isNotNull())
               .select(key, SPLIT, F.col("carry").alias("__v"),
                       F.lit(None).cast("timestamp").alias("__t"), F.lit(0).alias("__side")))

    version_rows = vs.select(key, SPLIT, vstruct.alias("__v"), F.col(version_time).alias("__t"),
                             F.lit(0).alias("__side"),
                             F.struct(*[F.col(c) for c in version_order]).alias("__o"))
    event_cols = [c for c in events.columns]
    event_rows = ev.select(F.col(key).alias("__k"), SPLIT, F.col(event_time).alias("__t"),
                           F.lit(1).alias("__side"),
                           F.struct(*[F.col(c) for c in event_cols]).alias("__ev"))
    event_rows = event_rows.withColumnRenamed("__k", key)
    unioned = (version_rows.unionByName(carries, allowMissingColumns=True)
               .unionByName(event_rows, allowMissingColumns=True))
    w = (Window.partitionBy(key, SPLIT)
         .orderBy(F.col("__t").asc_nulls_first(), F.col("__side"), F.col("__o").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    return (unioned.withColumn(out, F.last("__v", ignorenulls=True).over(w))
            .where(F.col("__side") == 1)
            .select("__ev.*", out))


def upsert(snapshot: DataFrame, changes: DataFrame, keys: list[str], deleted: Column) -> DataFrame:
    """Apply one winning change per key to a snapshot, replacing whole rows.

    ``changes`` has one row per changed key, with the snapshot's columns and a
    ``deleted`` flag; deleted keys are removed and untouched keys are kept.
    """
    kept = snapshot.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.where(~deleted).select(*snapshot.columns))


__all__ = ["latest_per_key", "effective_times", "next_effective_time", "as_of_join", "upsert"]
