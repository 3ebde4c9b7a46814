"""Removal of long byte strings that occurred before, whatever their words or lines are.

Every string of 100 bytes that also starts earlier (in a document with a smaller
id, or further left in the same one) is cut out.

1. Each string is filed under its anchor: of the shorter strings inside, the one
   with the least hash. Equal strings have equal anchors, and neighbours mostly
   share one, so a stretch of text goes as one row to the task of its anchor.
   Stretches whose anchor occurs once in the whole corpus stay behind; a
   count-min sketch tells which.
2. Of equal stretches only the earliest is looked at further: all strings of the
   others occurred before.
3. Each task sorts the suffixes of its stretches by difference cover and
   compares neighbours in that order to find equal strings and the earliest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import Texts, chunks, mix, ranges, rolling_hash, sliding, spans_hash, windows
from logtable.llm.suffixes import earlier_elsewhere
from logtable.llm.tables import RepeatedCells, any_columns, read_table, with_text_columns, without_names
from logtable.session import ship_package

SIZE = 100
# Bytes of stretches whose suffixes are sorted together; the stretches of one anchor are never parted.
SORTED_BYTES = 1 << 20
ADDED = "kept binary, n_bytes bigint, n_removed bigint, removed array<struct<at:bigint,bytes:bigint>>"


def anchors(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of the string at each byte, then all places of anchors and the anchors there."""
    inner = 1 << (size.bit_length() - 1)
    inner = inner // 2 if inner == size else inner
    hashes = rolling_hash(texts.data.astype(np.uint64) + np.uint64(1), size - inner + 1)
    least = sliding(np.minimum, hashes, inner)
    if not len(least):
        return least, least.astype(np.int64), least
    edge = np.zeros(inner - 1, np.uint64)
    places = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), inner) == hashes)
    return mix(least), places, mix(hashes[places])


def stretches(texts: Texts, anchor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor in one text: text, first byte, number of strings."""
    at, counts = windows(texts.offsets, size)
    owner = np.repeat(np.arange(len(texts)), counts)
    if not len(at):
        return owner, at, at
    new = np.concatenate([[True], (anchor[at[1:]] != anchor[at[:-1]]) | (owner[1:] != owner[:-1])])
    first = np.flatnonzero(new)
    return owner[first], at[first], np.diff(np.append(first, len(at)))


def oldest_copies(content: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Whether each row is the one of least age among those of equal content."""
    order = np.lexsort((age, content))
    first = np.concatenate([[True], content[order[1:]] != content[order[:-1]]])[:len(order)]
    out = np.zeros(len(order), bool)
    out[order[first]] = True
    return out


def ages(ids: pa.Array, at: np.ndarray) -> np.ndarray:
    """Numbers in the order of document id and place; equal for the same place of the same id."""
    if not len(at):
        return np.zeros(0, np.int64)
    rank = pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    return (rank << 40) + at


def one_per_place(age: np.ndarray) -> np.ndarray:
    """One row of each age: rows with a repeated id are the same document, not earlier ones."""
    return np.sort(np.unique(age, return_index=True)[1])


@any_columns("doc_id", "text")
def cut_repeated_bytes(docs: DataFrame, size: int = SIZE, sketch_bits: int = 29,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes in no ``size``-byte string that starts earlier.

    ``removed`` lists the maximal removed runs. Cuts may fall inside a character,
    so ``kept`` is binary. A null or empty text gives empty bytes. Rows that share
    an id count as one document. A row without an id keeps all its bytes, and
    others are not compared with it. Added columns replace input columns of the
    same name.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = known.schema["doc_id"].dataType.simpleString()

    def places(batches):
        for _, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(texts, size)[2].view(np.int64))], ["anchor"])

    sketch = RepeatedCells(known.mapInArrow(places, "anchor bigint"), "anchor", sketch_bits, 1)

    def candidates(batches):
        for part, texts in chunks(batches):
            anchor, places, there = anchors(texts, size)
            owner, first, strings = stretches(texts, anchor, size)
            maybe = sketch.repeated(anchor[first])
            owner, first, strings = owner[maybe], first[maybe], strings[maybe]
            once = one_per_place(ages(part.column("doc_id").take(pa.array(owner)), first - texts.offsets[owner]))
            owner, first, strings = owner[once], first[once], strings[once]
            ids, at = part.column("doc_id").take(pa.array(owner)), first - texts.offsets[owner]
            end = first + strings + size - 1
            # Later copies within the chunk need no bytes: they go whole.
            oldest = oldest_copies(spans_hash(texts.data, first, end), ages(ids, at))
            sizes = np.where(oldest, end - first, 0)
            # A stretch can hold a string twice only if it holds its anchor twice, one place after the other.
            twice = np.concatenate([[0], np.cumsum(there[1:] == there[:-1]), [0]])
            low, high = np.searchsorted(places, first), np.searchsorted(places, end, "right")
            folded = twice[np.maximum(high - 1, low)] > twice[low]
            data = texts.data[ranges(first, first + sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)), ids, pa.array(at), pa.array(strings), pa.array(folded),
                 pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])],
                ["anchor", "doc_id", "at", "strings", "folded", "bytes"])

    found = known.mapInArrow(candidates, f"anchor bigint, doc_id {id_type}, at bigint, strings bigint, "
                                         "folded boolean, bytes binary")
    # Copies without bytes only pass through, so they are dealt out evenly.
    task = F.when(F.octet_length("bytes") > 0, F.col("anchor")).otherwise(F.xxhash64("doc_id", "at"))
    repeated = found.repartition(task).sortWithinPartitions("anchor").mapInArrow(
        lambda batches: compare(batches, size), f"doc_id {id_type}, at bigint, strings bigint")
    cut = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "strings")).alias("_cut"))

    def keep(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        return kept_bytes(texts, part.column("_cut"), size)

    marked = docs.join(cut.withColumnRenamed("doc_id", "_id"), F.col(doc_id) == F.col("_id"), "left").drop("_id")
    return with_text_columns(marked, keep, ADDED, text).select(
        *without_names(docs, ADDED), "kept", "n_bytes", "n_removed", "removed")


def compare(batches, size: int):
    """Runs of strings that occurred before, from rows sorted by anchor."""
    waiting: list[pa.RecordBatch] = []
    held = 0

    def finish(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["doc_id"].combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        rows = rows.take(pa.array(one_per_place(ages(ids, rows["at"].to_numpy())))).combine_chunks()
        content = rows["bytes"].combine_chunks()
        content = content.chunk(0) if isinstance(content, pa.ChunkedArray) else content
        ids = rows["doc_id"].combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        offsets = np.frombuffer(content.buffers()[1], np.int32)[content.offset:content.offset + len(content) + 1]
        offsets = offsets.astype(np.int64)
        data = np.frombuffer(content.buffers()[2], np.uint8)
        at, strings = rows["at"].to_numpy(), rows["strings"].to_numpy()
        age = ages(ids, at)
        oldest = np.flatnonzero(oldest_copies(spans_hash(data, offsets[:-1], offsets[1:]), age))
        gone = np.ones(int(strings.sum()), bool)
        first = np.cumsum(strings) - strings
        # Only the oldest copy of each stretch may hold strings that are new; they all are
        # if no other stretch has its anchor.
        gone[ranges(first[oldest], first[oldest] + strings[oldest])] = False
        _, group, members = np.unique(rows["anchor"].to_numpy()[oldest], return_inverse=True, return_counts=True)
        oldest = oldest[(members[group] > 1) | rows["folded"].to_numpy()[oldest]]
        sizes = (offsets[1:] - offsets[:-1])[oldest]
        bytes_ = data[ranges(offsets[oldest], offsets[oldest] + sizes)]
        begin = np.cumsum(sizes) - sizes
        mine = ranges(first[oldest], first[oldest] + strings[oldest])
        inside = ranges(np.zeros(len(oldest), np.int64), strings[oldest])
        gone[mine] = earlier_elsewhere(bytes_, np.repeat(begin, strings[oldest]) + inside,
                                       np.repeat(age[oldest], strings[oldest]) + inside, size)
        owner = np.repeat(np.arange(len(strings)), strings)
        edge = gone & np.concatenate([[True], ~gone[:-1] | (owner[1:] != owner[:-1])])
        runs = np.flatnonzero(edge)
        counts = np.bincount(np.cumsum(edge)[gone] - 1, minlength=len(runs))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(owner[runs])), pa.array(at[owner[runs]] + runs - first[owner[runs]]),
             pa.array(counts.astype(np.int64))], ["doc_id", "at", "strings"])

    for batch in batches:
        whole = pc.equal(pc.binary_length(batch.column("bytes")), 0)
        yield batch.filter(whole).select(["doc_id", "at", "strings"])
        batch = batch.filter(pc.invert(whole))
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        waiting.append(batch)
        held += batch.column("bytes").nbytes
        # All rows before the last anchor seen are complete.
        open_from = int(np.searchsorted(anchor, anchor[-1]))
        if held < SORTED_BYTES or not open_from:
            continue
        waiting[-1] = batch.slice(0, open_from)
        yield from pieces(pa.Table.from_batches(waiting), finish)
        waiting = [batch.slice(open_from)]
        held = waiting[0].column("bytes").nbytes
    if waiting:
        yield from pieces(pa.Table.from_batches(waiting), finish)


def pieces(rows: pa.Table, finish):
    """``finish`` for runs of whole anchors with about the wanted number of bytes."""
    anchor = rows["anchor"].to_numpy()
    total = np.cumsum(pc.binary_length(rows["bytes"]).to_numpy())
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    filled = (total[starts] // SORTED_BYTES)
    cuts = starts[np.concatenate([[True], filled[1:] != filled[:-1]])]
    for first, end in zip(cuts, np.append(cuts[1:], len(anchor)), strict=True):
        yield finish(rows.slice(int(first), int(end - first)))


def kept_bytes(texts: Texts, cuts: pa.Array, size: int) -> dict[str, pa.Array]:
    """The bytes outside all removed strings, counts, and the removed runs."""
    counts = np.diff(texts.offsets)
    sizes = np.nan_to_num(np.asarray(cuts.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat = cuts.flatten()
    at, strings = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    step = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(step, texts.offsets[owner] + np.minimum(at, counts[owner]), 1)
    np.subtract.at(step, texts.offsets[owner] + np.minimum(at + strings + size - 1, counts[owner]), 1)
    gone = np.cumsum(step[:-1]) > 0
    edge = gone & np.concatenate([[True], ~gone[:-1]])[:len(gone)]
    starts = texts.offsets[:-1][counts > 0]
    edge[starts] = gone[starts]
    runs = np.flatnonzero(edge)
    text = np.searchsorted(texts.offsets, runs, "right") - 1
    length = np.bincount(np.cumsum(edge)[gone] - 1, minlength=len(runs))
    spans = pa.StructArray.from_arrays([pa.array(runs - texts.offsets[text]), pa.array(length.astype(np.int64))],
                                       ["at", "bytes"])
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[texts.offsets]).astype(np.int64)
    kept = np.concatenate([[0], np.cumsum(counts - removed)]).astype(np.int32)
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32)
    return {
        "kept": pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(kept),
                                                                     pa.py_buffer(texts.data[~gone])]),
        "n_bytes": pa.array(counts), "n_removed": pa.array(removed),
        "removed": pa.ListArray.from_arrays(pa.array(per_text), spans),
    }


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 100 or more, their runs, and a digest of the rest."""
    cut = cut_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
