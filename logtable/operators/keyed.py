"""Ordered per-key scans that stay spread out when one key is hot.

A running aggregate "per key, in order" is usually a window partitioned by the
key, which puts every row of a key into one task. A single user, package or
source can own a large share of a log, so these helpers partition by
(key, split) instead, where the split is a coarse slice of the order (an
offset range or a time slice). Each split gets a *carry* row holding the
aggregate of all earlier splits of its key; that carry comes from a small
table of one row per (key, split), so the heavy rows are shuffled only once
and no task ever holds more than one split of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SPLIT = "__split"
IS_CARRY = "__is_carry"


def split_by_range(col: Column, width: int) -> Column:
    """Split number of an ordered numeric column: ``floor(col / width)``."""
    return F.floor(col / F.lit(width)).cast("bigint")


def split_by_time(ts: Column, seconds: int) -> Column:
    """Split number of a timestamp: whole ``seconds``-long slices since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def carry_last(splits: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each (keys, split) row, the last non-null ``value`` of an earlier split.

    ``splits`` has one row per (keys, SPLIT) and a nullable ``value``; the
    result adds ``carry``. The window here runs over split summaries only, so a
    hot key contributes one row per split, not one per record.
    """
    w = (Window.partitionBy(*keys).orderBy(SPLIT)
         .rowsBetween(Window.unboundedPreceding, -1))
    return splits.withColumn("carry", F.last(value, ignorenulls=True).over(w))


def carry_max(splits: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each (keys, split) row, the greatest ``value`` over earlier splits."""
    w = (Window.partitionBy(*keys).orderBy(SPLIT)
         .rowsBetween(Window.unboundedPreceding, -1))
    return splits.withColumn("carry", F.max(value).over(w))


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                split: Column, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the row (unless ``inclusive`` is
    false) and all earlier rows of its key; null when there is none.

    ``order`` orders rows within a key; ``split`` must be non-decreasing in that
    order (for example an offset range). Rows are scanned per (key, split), with
    the maximum of earlier splits carried in.
    """
    base = df.withColumn(SPLIT, split)
    summary = base.groupBy(*keys, SPLIT).agg(F.max(value).alias("__split_max"))
    carries = (carry_max(summary, keys, "__split_max")
               .where(F.col("carry").isNotNull())
               .select(*keys, SPLIT, F.col("carry").alias(value), F.lit(True).alias(IS_CARRY)))
    rows = base.withColumn(IS_CARRY, F.lit(False))
    unioned = rows.unionByName(carries, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, SPLIT)
         .orderBy(F.col(IS_CARRY).desc(), *[F.col(c).asc_nulls_first() for c in order])
         .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    return (unioned.withColumn(out, F.max(value).over(w))
            .where(~F.col(IS_CARRY))
            .drop(IS_CARRY, SPLIT))


def next_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
               split: Column) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order`` (null for the last).

    Each split gets a trailing row holding the first value of the key's next
    split, so a hot key is still scanned split by split.
    """
    base = df.withColumn(SPLIT, split)
    firsts = (base.groupBy(*keys, SPLIT)
              .agg(F.min_by(F.col(value), F.struct(*order)).alias("__first")))
    w_next = Window.partitionBy(*keys).orderBy(SPLIT)
    tails = (firsts.withColumn(value, F.lead("__first").over(w_next))
             .where(F.col(value).isNotNull())
             .select(*keys, SPLIT, value, F.lit(True).alias(IS_CARRY)))
    rows = base.withColumn(IS_CARRY, F.lit(False))
    unioned = rows.unionByName(tails, allowMissingColumns=True)
    w = Window.partitionBy(*keys, SPLIT).orderBy(F.col(IS_CARRY).asc(), *[F.col(c) for c in order])
    return (unioned.withColumn(out, F.lead(value).over(w))
            .where(~F.col(IS_CARRY))
            .drop(IS_CARRY, SPLIT))
