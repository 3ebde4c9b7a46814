"""Removal of long passages that an earlier document already has.

A window is a run of consecutive words. Every window that also starts in a
document with a smaller id is cut out, so the first document keeps the passage.

1. A count-min sketch, filled by all tasks and merged, overestimates how often
   each window occurs. Neighbouring windows share one entry: the phrase with
   the least hash among the phrases in the window. A window can't occur more
   often than its phrase, so the estimate never falls short, and the sketch
   holds about one entry for 16 words.
2. Only windows that the sketch calls repeated are written out and grouped
   exactly, by a 64-bit hash of their words, to find their first document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import (Texts, Words, chunks, covered, first_in_text, mix, rolling_hash, sliding,
                                 strings, windows, word_hashes, words_of)
from logtable.llm.tables import RepeatedCells, any_columns, read_table, with_text_columns, without_names
from logtable.session import materialize, ship_package

WINDOW = 50
ADDED = "kept_text string, n_words bigint, n_removed bigint"


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, an evenly spread hash of its phrase with the least hash."""
    phrases = 1 << (window.bit_length() - 1)
    if phrases == window:
        phrases //= 2
    return mix(sliding(np.minimum, rolling_hash(hashes, window - phrases + 1), phrases))


@any_columns("doc_id", "text")
def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, sketch_bits: int = 28,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept_text``, the words that no earlier document has in a window of ``window``.

    Words are runs without ASCII white space; kept ones are joined by single
    spaces. ``n_words`` and ``n_removed`` count words of the input. A null or
    empty text gives an empty ``kept_text`` and zeros. Rows that share an id
    count as one document. A row without an id keeps all its words, and others
    are not compared with it. Added columns replace input columns of the same
    name.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def phrases(batches):
        for part, texts in chunks(batches):
            words = words_of(texts)
            at, counts = windows(words.bounds, window)
            key = anchors(word_hashes(texts, words), window)[at]
            first = first_in_text(np.repeat(np.arange(len(texts)), counts), key)
            yield pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64))], ["phrase"])

    sketch = RepeatedCells(known.mapInArrow(phrases, "phrase bigint"), "phrase", sketch_bits)

    def candidates(batches):
        for part, texts in chunks(batches):
            words = words_of(texts)
            at, counts = windows(words.bounds, window)
            hashes = word_hashes(texts, words)
            maybe = sketch.repeated(anchors(hashes, window)[at])
            owner = np.repeat(np.arange(len(texts)), counts)[maybe]
            at = at[maybe]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rolling_hash(hashes, window)[at].view(np.int64)), part.column("doc_id").take(pa.array(owner)),
                 pa.array((at - words.bounds[owner]).astype(np.int32))], ["passage", "doc_id", "at"])

    id_type = known.schema["doc_id"].dataType.simpleString()
    found = materialize(known.mapInArrow(candidates, f"passage bigint, doc_id {id_type}, at int"), "passages")
    first = found.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("passage", "first")
    cut = found.join(first, "passage").where("doc_id > first").groupBy("doc_id").agg(
        F.collect_list("at").alias("_cut")).withColumnRenamed("doc_id", "_id")

    def keep(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        return kept_words(texts, words_of(texts), part.column("_cut"), window)

    marked = docs.join(cut, docs[doc_id] == cut["_id"], "left").drop("_id")
    out = with_text_columns(marked, keep, ADDED, text)
    return out.select(*without_names(docs, ADDED), "kept_text", "n_words", "n_removed")


def kept_words(texts: Texts, words: Words, cuts: pa.Array, window: int) -> dict[str, pa.Array]:
    """The words outside all windows that start at ``cuts``, joined by spaces, and the counts."""
    counts = words.counts()
    sizes = np.nan_to_num(np.asarray(cuts.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = cuts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    at, owner = at[at + window <= counts[owner]], owner[at + window <= counts[owner]]
    gone = covered(words.bounds[owner] + at, window, len(words.starts))
    kept = np.flatnonzero(~gone)
    texts_kept = words.owner()[kept]
    # Each kept word with one space before it, but for the first of a text.
    step = np.zeros(len(texts.data) + 1, np.int8)
    step[words.starts[kept]] += 1
    np.subtract.at(step, words.ends[kept], 1)
    inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    pieces = texts.data[inside]
    lengths = (words.ends - words.starts)[kept]
    first = np.ones(len(kept), bool)
    first[1:] = texts_kept[1:] != texts_kept[:-1]
    before = (np.cumsum(lengths) - lengths)[~first]
    joined = np.insert(pieces, before, 0x20)
    size = np.bincount(texts_kept, weights=lengths + ~first, minlength=len(texts)).astype(np.int64)
    removed = np.bincount(words.owner()[gone], minlength=len(texts))
    return {"kept_text": strings(joined, size), "n_words": pa.array(counts), "n_removed": pa.array(removed)}


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 50 or more words, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
