"""Helpers for operators that take documents and give documents back."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from inspect import signature
from re import fullmatch

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from logtable.llm.arrays import CHUNK_BYTES, Texts, chunks, replace
from logtable.session import ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without_names(df: DataFrame, added: str) -> list[str]:
    """The columns of ``df`` that no column of the DDL list ``added`` replaces (names in any case)."""
    names = {f.name.lower() for f in StructType.fromDDL(added).fields}
    return [c for c in df.columns if c.lower() not in names]


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named by number, which clash with no other column and need no quotes."""
    return docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])


def number_of(docs: DataFrame, column: str) -> str:
    """The name that ``set_apart`` gives to a column."""
    return f"c{[c.lower() for c in docs.columns].index(column.lower())}"


def own_columns(found: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` that ``found`` still has by number, under their own names."""
    return [F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if f"c{i}" in found.columns]


def any_columns(*parameters: str) -> Callable:
    """For operators whose tables may have columns of any name.

    The operator gets its first argument with columns named by number, and these
    numbers for the ``parameters`` that name columns. The result has the table's
    own names again; columns that the operator adds replace those of the same name.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        called = signature(operator)

        @wraps(operator)
        def run(*args, **kwargs) -> DataFrame:
            given = called.bind(*args, **kwargs)
            given.apply_defaults()
            first = next(iter(called.parameters))
            docs = given.arguments[first]
            given.arguments[first] = set_apart(docs)
            for name in parameters:
                given.arguments[name] = number_of(docs, given.arguments[name])
            found = operator(*given.args, **given.kwargs)
            added = [c for c in found.columns if not fullmatch(r"c\d+", c)]
            replaced = {c.lower() for c in added}
            kept = [F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)
                    if f"c{i}" in found.columns and c.lower() not in replaced]
            return found.select(*kept, *added)

        return run

    return decorate


def with_text_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch, Texts], dict[str, pa.Array]],
                      added: str, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from runs of whole texts.

    ``added`` lists them in DDL form. They replace columns of the same name.
    """
    ship_package(docs.sparkSession)
    fields = StructType.fromDDL(added).fields
    names = {f.name.lower() for f in fields}
    schema = StructType([f for f in docs.schema.fields if f.name.lower() not in names] + fields)

    def run(batches):
        for part, texts in chunks(batches, text, chunk_bytes):
            yield replace(part, compute(part, texts))

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, kept from training so that models can be measured on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer, chosen by a hash of ``key``."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chance = (F.xxhash64(F.lit("sample"), key) % 1_000_000 + 1_000_000) / 2_000_000
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (chance < per_label / count))
    return rows.where(chosen)


class RepeatedCells:
    """A count-min sketch kept as what a filter needs: which cells were counted twice or more.

    Tasks count their own cells and Spark sums the counts by cell, so partial
    sketches merge in the shuffle. The driver gets one bit per cell:
    ``rows * 2**bits / 8`` bytes, whatever the size of the input. A fuller
    sketch lets more keys pass; it never holds back a repeated one.
    """

    def __init__(self, keys: DataFrame, key: str, bits: int = 28, rows: int = 2, least: int = 2):
        """``keys`` has one row per counted occurrence; ``key`` is an evenly spread 64-bit hash.

        With ``least=1`` the cells only tell which keys are there at all.
        """
        self.bits = bits
        self.shifts = [(64 - bits) * r // max(rows - 1, 1) for r in range(rows)]
        cells = keys.select(F.explode(F.array(*[
            F.shiftrightunsigned(key, shift).bitwiseAND((1 << bits) - 1) + F.lit(r << bits)
            for r, shift in enumerate(self.shifts)])).alias("cell"))
        twice = cells.groupBy("cell").count().where(F.col("count") >= least)
        slices = twice.groupBy(F.shiftright("cell", 15).alias("slice")).agg(
            F.bitmap_construct_agg(F.col("cell").bitwiseAND(32767)).alias("marks"))
        marks = np.zeros((rows << bits) // 8, np.uint8)
        for row in slices.collect():
            marks[row["slice"] * 4096:(row["slice"] + 1) * 4096] = np.frombuffer(row["marks"], np.uint8)
        self.marks: Broadcast = keys.sparkSession.sparkContext.broadcast(marks)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been counted twice or more."""
        marks, out = self.marks.value, np.ones(len(keys), bool)
        for r, shift in enumerate(self.shifts):
            cell = ((keys >> np.uint64(shift)) & np.uint64((1 << self.bits) - 1)) + np.uint64(r << self.bits)
            out &= (marks[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def marked_keys(keys: DataFrame, key: str, most_bits: int = 31) -> RepeatedCells:
    """A filter that lets the given distinct keys pass, and at most about one in 250 others.

    It takes 16 bits a key, up to 2**``most_bits`` bits in all; beyond that more others pass.
    """
    bits = min(max((16 * keys.count()).bit_length(), 16), most_bits)
    return RepeatedCells(keys, key, bits - 1, 2, least=1)
