"""Interleaving sources so that every stretch of the mix has the target weights.

Each source is cut into blocks of documents, and each slot of the mix takes one
block. In the ideal mix, all sources that are not used up advance at the same time,
each by its weight. A block may start in the slot where the ideal mix begins with it,
and has to be placed by the slot where the ideal mix is through with it. In each slot,
the released block with the earliest deadline runs. So every source is less than one
block away from the ideal mix in every slot, up to the end; once a source is used up,
the others share its slots by their weights.

The plan has one row a block and is made one slot after the other. Everything that
touches documents is built-in DataFrame operations.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtable.llm.tables import any_columns, read_table, without_names
from logtable.session import materialize

# Slots of the plan that are held in memory; a longer plan is stored piece by piece.
PIECE = 1_000_000
# The documents of a source are numbered in this many parts at once.
PARTS = 4096
ADDED = "mix_slot bigint, mix_position bigint, in_balance boolean"


class IdealMix:
    """The mix in which all sources advance at once, each by its weight, until its blocks are used up.

    Its time runs such that a source of weight ``w`` has had ``w * time`` blocks.
    """

    def __init__(self, weights: np.ndarray, blocks: np.ndarray):
        order = np.argsort(blocks / weights, kind="stable")
        self.ends = (blocks / weights)[order].tolist()
        self.used_up = [0, *np.cumsum(blocks[order]).tolist()]
        self.rate = [*np.cumsum(weights[order][::-1])[::-1].tolist(), 0.0]

    def slot(self, time: float) -> float:
        """How many slots the mix has filled by ``time``."""
        gone = bisect_left(self.ends, time)
        return round(self.used_up[gone] + time * self.rate[gone], 6)


def schedule(weights: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, int]]:
    """The source and its block for each slot: of the released blocks, the one with the earliest deadline."""
    ideal, weight, last = IdealMix(weights, blocks), weights.tolist(), blocks.tolist()

    def block(source: int, k: int) -> tuple[int, int, int, int]:
        return floor(ideal.slot(k / weight[source])), ceil(ideal.slot((k + 1) / weight[source])), source, k

    # Each source has one block in either heap, its next one.
    later, released = [block(i, 0) for i, n in enumerate(last) if n], []
    heapq.heapify(later)
    for slot in range(sum(last)):
        while later and (later[0][0] <= slot or not released):
            heapq.heappush(released, heapq.heappop(later)[1:])
        _, source, k = heapq.heappop(released)
        yield source, k
        if k + 1 < last[source]:
            heapq.heappush(later, block(source, k + 1))


def plan_blocks(spark: SparkSession, weights: np.ndarray, blocks: np.ndarray, piece: int = PIECE) -> DataFrame:
    """The slot ``_slot`` of each block ``_b`` of each source ``_n``."""
    slots, begins, plan = schedule(weights, blocks), 0, None
    while rows := list(islice(slots, piece)):
        number, block = np.array(rows, np.int64).T
        part = spark.createDataFrame(pa.table({"_n": number, "_b": block, "_slot": np.arange(begins, begins + len(rows))}))
        begins += len(rows)
        if plan is None and begins == blocks.sum():
            # At most ``piece`` rows.
            return F.broadcast(part)
        part = materialize(part, "mix")
        plan = part if plan is None else plan.union(part)
    return plan


@any_columns("source", "doc_id")
def mix_sources(docs: DataFrame, weights: dict | None = None, block_rows: int = 100, temperature: float = 0.5,
                source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the place of each document in the mix.

    ``weights`` maps every source to its target weight; without it, weights are
    the sources' document counts to the power ``temperature``. ``mix_slot`` is
    the slot of the document's block, ``mix_position`` orders the whole mix, and
    ``in_balance`` marks the stretch before the first source runs out; after it,
    the others go on by their weights. No document is left out.

    A null source is a source of its own (``None`` in ``weights``). Documents of
    one source are taken in an order shuffled by a hash of the id; repeated ids
    get places of their own. Added columns replace input columns of the same name.
    """
    spark = docs.sparkSession
    kept = without_names(docs, ADDED)
    keyed = docs.select(*kept, F.col(source).alias("_source"), F.xxhash64(doc_id).alias("_order")).withColumn(
        "_part", F.shiftrightunsigned("_order", 52).cast("int"))
    parts = keyed.groupBy("_source", "_part").count()
    sizes = {r["_source"]: r["n"] for r in parts.groupBy("_source").agg(F.sum("count").alias("n")).collect()}
    if not sizes:
        return docs.select(*kept, F.lit(0).cast("long").alias("mix_slot"), F.lit(0).cast("long").alias("mix_position"),
                           F.lit(True).alias("in_balance"))
    if weights is None:
        weights = {s: n ** temperature for s, n in sizes.items()}
    elif missing := [s for s in sizes if s not in weights]:
        raise ValueError(f"no weight for the sources {missing[:10]}")
    names = sorted(sizes, key=str)
    target = np.array([weights[s] for s in names], float)
    if not (target > 0).all():
        raise ValueError("every source needs a weight above zero")
    counts = np.array([sizes[s] for s in names])
    blocks = -(-counts // block_rows)
    plan = plan_blocks(spark, target, blocks)
    runs_out = floor(IdealMix(target, blocks).slot((counts // block_rows / target).min()))

    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("_source").alias("_s"), F.col("_part").alias("_p"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_source", "_part").orderBy("_order", doc_id)
    ranked = keyed.withColumn("_in_part", F.row_number().over(inside) - 1)
    ranked = ranked.join(begins, ranked["_source"].eqNullSafe(begins["_s"]) & (ranked["_part"] == begins["_p"]))
    rank = F.col("_before") + F.col("_in_part")
    ranked = ranked.withColumn("_row", rank % block_rows).withColumn("_block", F.floor(rank / block_rows))

    type_name = docs.schema[source].dataType.simpleString()
    sources = spark.createDataFrame(list(zip(names, range(len(names)), strict=True)), f"_t {type_name}, _number long")
    ranked = ranked.join(F.broadcast(sources), ranked["_source"].eqNullSafe(sources["_t"]))
    placed = ranked.join(plan, (F.col("_number") == F.col("_n")) & (F.col("_block") == F.col("_b")))
    return placed.select(*kept, F.col("_slot").alias("mix_slot"), (F.col("_slot") * block_rows + F.col("_row")).alias("mix_position"),
                         (F.col("_slot") < runs_out).alias("in_balance"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by the square root of their sizes."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
