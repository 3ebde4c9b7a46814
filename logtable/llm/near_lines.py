"""Removal of lines that an earlier document or line already has, exactly or almost.

A line stands for the set of its six-character sequences (shingles). Lines are
linked if their sets share at least 60 % of their union, which allows for about
one changed letter in 25. Different lines of one language, even very long ones,
mostly share less than 10 %.

1. MinHash: the shingles are dealt into 64 bins, and the least hash of each bin is
   a value of the signature. An empty bin takes the value of another one, which is
   the same one in every line, so few shingles are no resemblance.
2. Every four values give the key of a bucket. Of pairs that share 60 %, about 9 in 10
   meet in one of the 16 buckets, at 70 % 98 in 100, at 80 % all but one in thousands.
3. One byte of each value makes a sketch. Lines whose sketch is unlike all others in the
   bucket met by chance and leave it; at the limit of 60 %, that takes less than one line in a million.
   The lines left in a bucket are compared exactly, each bucket by itself.
4. Only links found that way are followed to groups. Of each group, the first line
   in the order of documents stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import (Texts, Words, chunks, lines_of, mix, ranges, rolling_hash, spans_hash, strings, words_of)
from logtable.llm.components import components
from logtable.llm.similar_sets import distinct_members, int_lists, link_buckets, shared_keys, without_strangers
from logtable.llm.tables import any_columns, marked_keys, read_table, with_text_columns, without_names
from logtable.session import materialize, ship_package

SHINGLE, PERCENT = 6, 60
BIN_BITS, ROWS = 6, 4
BINS = 1 << BIN_BITS
# Lines are hashed in chunks of this many bytes, and their shingles about so many at once.
TEXT_BYTES, TOGETHER = 1 << 22, 1 << 15
EMPTY = np.uint64((1 << 64) - 1)
# Lines with values of their own in so many bins have a sketch. Lines that share 60 % have 38 of its 64 bytes in
# common, give or take 4 (standard deviation), others about 13; so many are asked for.
FILLED, ALIKE = 54, 17
# For each bin, the order in which the others lend it a value.
LENDERS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=0)
ADDED = "n_lines bigint, n_removed_lines bigint"


def shingles(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all shingles, line by line, and how many each line has; a line shorter than a shingle is one.

    Lines come in the order of the text, and their hashes in runs of lines that fit the processor's cache.
    """
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first, size = starts, ends - starts
    if len(codes) < len(texts.data):
        at = np.flatnonzero((texts.data & 0xC0) != 0x80)
        first = np.searchsorted(at, starts)
        size = np.searchsorted(at, ends) - first
    counts = np.maximum(size - SHINGLE + 1, 1)
    total = np.cumsum(counts)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(total, total[i] - counts[i] + TOGETHER, "right")), i + 1)
        low, mine = first[i], counts[i:j]
        rolled = np.concatenate([rolling_hash(codes[low:first[j - 1] + size[j - 1]], SHINGLE), np.zeros(SHINGLE, np.uint64)])
        hashes = rolled[ranges(first[i:j] - low, first[i:j] - low + mine)]
        short = np.flatnonzero(size[i:j] < SHINGLE)
        if len(short):
            hashes[(np.cumsum(mine) - mine)[short]] = spans_hash(texts.data, starts[i + short], ends[i + short])
        yield hashes, mine
        i = j


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The set of each text that is one line."""
    members, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for hashes, counts in shingles(texts, texts.offsets[:-1], texts.offsets[1:]):
        found, bounds = distinct_members(np.repeat(np.arange(len(counts)), counts), hashes, len(counts))
        members.append(found)
        sizes.append(np.diff(bounds))
    return np.concatenate(members), np.cumsum(np.concatenate(sizes))


def line_keys(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket keys and the sketch of each line, one row a line, and whether the sketch has enough values.

    Lines come in the order of the text.
    """
    out, sketches, enough = [np.zeros((0, BINS // ROWS), np.uint64)], [np.zeros((0, BINS), np.uint8)], [np.zeros(0, bool)]
    for hashes, counts in shingles(texts, starts, ends):
        # The first bits of a hash are its bin.
        bins = np.repeat(np.arange(len(counts)) * BINS, counts)
        bins += (hashes >> np.uint64(64 - BIN_BITS)).view(np.int64)
        least = np.full(len(counts) * BINS, EMPTY)
        np.minimum.at(least, bins, hashes)
        values = least.copy()
        empty = np.flatnonzero(least == EMPTY)
        enough.append(np.bincount(empty // BINS, minlength=len(counts)) <= BINS - FILLED)
        for lender in LENDERS:
            if not len(empty):
                break
            lent = least[empty - empty % BINS + lender[empty % BINS]]
            values[empty] = lent
            empty = empty[lent == EMPTY]
        values = values.reshape(-1, BINS)
        keys = np.broadcast_to(np.arange(BINS // ROWS, dtype=np.uint64), (len(counts), BINS // ROWS))
        for row in range(ROWS):
            keys = mix(keys + values[:, row::ROWS])
        out.append(keys)
        sketches.append(values.astype(np.uint8))
    return np.concatenate(out), np.concatenate(sketches), np.concatenate(enough)


def binaries(present: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A binary column with one of ``rows`` for each value that is ``present``, and nulls."""
    offsets = np.concatenate([[0], np.cumsum(present) * rows.shape[1]]).astype(np.int32)
    valid = pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.Array.from_buffers(pa.binary(), len(present), [valid, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def distinct_lines(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """All lines and their hashes; then the index of the first line of each hash, in the order of the text."""
    lines = lines_of(texts, words_of(texts))
    names = spans_hash(texts.data, lines.starts, lines.ends)
    return lines, names, np.sort(np.unique(names, return_index=True)[1])


@any_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with lines taken out of ``text``, and the counts ``n_lines`` and ``n_removed_lines``.

    Only lines with a word count and are compared; others stay. A removed line
    takes its line feed along. A null text stays null. Rows that share an id
    count as one document; a row without an id keeps all its lines, and others
    are not compared with it. Added columns replace input columns of the same name.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = known.schema["doc_id"].dataType.simpleString()

    def keyed(batches):
        for part, texts in chunks(batches, limit=TEXT_BYTES):
            lines, names, one = distinct_lines(texts)
            key, sketch, enough = line_keys(texts, lines.starts[one], lines.ends[one])
            owner, every = lines.owner(), np.arange(len(names))
            # The keys go with one line of each hash.
            chosen = np.zeros(len(names), bool)
            chosen[one] = True
            sketched = np.zeros(len(names), bool)
            sketched[one] = enough
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), part.column("doc_id").take(pa.array(owner)),
                 pa.array((every - lines.bounds[owner]).astype(np.int32)),
                 int_lists(chosen * key.shape[1], key.view(np.int64).ravel()),
                 binaries(sketched, sketch[enough])], ["id", "doc_id", "line", "keys", "sketch"])

    found = materialize(known.mapInArrow(
        keyed, f"id bigint, doc_id {id_type}, line int, keys array<bigint>, sketch binary"), "lines")
    buckets = shared_keys(found.select("id", F.explode("keys").alias("key")))
    buckets = materialize(without_strangers(buckets, found.where("sketch IS NOT NULL").select("id", "sketch"), ALIKE), "buckets")
    marked = marked_keys(buckets.select("id").distinct(), "id")

    def contents(batches):
        for _, texts in chunks(batches, limit=TEXT_BYTES):
            lines, names, one = distinct_lines(texts)
            one = one[marked.repeated(names[one])]
            starts, ends = lines.starts[one], lines.ends[one]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[one].view(np.int64)), strings(texts.data[ranges(starts, ends)], ends - starts)],
                ["id", "content"])

    links = link_buckets(buckets, known.mapInArrow(contents, "id bigint, content string"), shingle_sets, PERCENT)
    linked = components(links).withColumnsRenamed({"node": "id", "component": "group"})
    grouped = materialize(found.select("id", "doc_id", "line").join(linked, "id", "left").select(
        F.coalesce("group", "id").alias("group"), "doc_id", "line"), "lines")
    place = F.struct("doc_id", "line")
    first = materialize(grouped.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first < last").select("group", "first"), "lines")
    cut = grouped.join(first, "group").where(place > F.col("first")).groupBy("doc_id").agg(
        F.collect_list("line").alias("_cut")).withColumnRenamed("doc_id", "_id")

    def keep(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        lines, cuts = lines_of(texts, words_of(texts)), part.column("_cut")
        sizes = np.nan_to_num(np.asarray(cuts.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        number = cuts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        inside = number < lines.counts()[owner]
        gone = np.unique((lines.bounds[owner] + number)[inside])
        end = np.minimum(lines.ends[gone] + 1, texts.offsets[1:][lines.owner()[gone]])
        kept = np.ones(len(texts.data), bool)
        kept[ranges(lines.starts[gone], end)] = False
        size = np.diff(np.concatenate([[0], np.cumsum(kept)])[texts.offsets])
        left = strings(texts.data[kept], size)
        if part.column(text).null_count:
            left = pc.if_else(part.column(text).is_null(), pa.scalar(None, pa.string()), left)
        return {"_text": left, "n_lines": pa.array(lines.counts()),
                "n_removed_lines": pa.array(np.bincount(lines.owner()[gone], minlength=len(texts)))}

    marked = docs.join(cut, docs[doc_id] == cut["_id"], "left").drop("_id")
    out = with_text_columns(marked, keep, f"_text string, {ADDED}", text)
    return out.select(*[F.col("_text").alias(c) if c == text else c for c in without_names(docs, ADDED)],
                      "n_lines", "n_removed_lines")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier one has, exactly or almost."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
