"""Groups of documents whose word sequences are almost the same.

A document stands for the set of its four-word sequences (shingles); two are
linked if their sets share at least 85 % of their union.

Keys: the range of hashes is cut into buckets of a few members, fewer the less
linked sets have to share, and each filled bucket gives a key, the hash of its
members. Linked sets differ in fewer members than they have filled buckets, so at
least one filled bucket is equal. A set with too few filled buckets for that has
its least members as further keys, one more than linked sets may differ in: two
such sets have one of them in common. Sizes of linked sets are at most one class
apart, and the smaller set has the keys of both classes. Sets with common keys
then go into a prefix tree in the order of the hashes, which decides exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import Texts, chunks, lowered, mix, ranges, rolling_hash, word_hashes, words_of
from logtable.llm.similar_sets import MEMBER_BITS, connect, distinct_members, links_by_key, one_per_key
from logtable.llm.tables import RepeatedCells, any_columns, read_table, with_text_columns, without_names
from logtable.session import materialize, ship_package

SHINGLE = 4
PERCENT = 85


def shingle_sets(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text; a text of fewer words has one, all of its words."""
    folded = lowered(texts)
    words = words_of(folded)
    hashes, counts, owner = word_hashes(folded, words), words.counts(), words.owner()
    all_ = np.concatenate([rolling_hash(hashes, shingle), np.zeros(shingle, np.uint64)])[:len(hashes)]
    inside = np.arange(len(hashes)) + shingle <= words.bounds[1:][owner]
    for size in range(1, shingle):
        short = words.bounds[:-1][counts == size]
        all_[short] = rolling_hash(hashes, size)[short] + np.uint64(size)
        inside[short] = True
    return distinct_members(owner[inside], mix(all_[inside]), len(texts))


def set_hashes(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(mix(members.astype(np.uint64) + np.uint64(1)), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def bucket_keys(members: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets, and the set of each key."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(members.astype(np.uint64) + np.uint64(7))
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    own, step = size_class(sizes, percent), class_step(percent)
    # With 85 %, four members a bucket; with less to share, more buckets have to be filled.
    held_each = min(max(percent / max(100 - percent, 1) - 5 / 3, 0.5), 4)
    # A partner may be larger and of the next class; then this set needs the keys of that one as well.
    upper = size_class(sizes * 100 // percent, percent)
    for class_, use in ((own, sizes > 0), (upper, (sizes > 0) & (upper != own))):
        largest = np.exp2(class_ * step)
        buckets = np.ceil(largest / held_each).astype(np.int64)
        mine = use[owner]
        bucket = ((members[mine] >> (MEMBER_BITS - 32)) * buckets[owner[mine]]) >> 32
        cell = owner[mine] << 32 | bucket
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])[:len(cell)])
        if not len(first):
            continue
        content = np.add.reduceat(mixed[mine], first)
        held = np.diff(np.append(first, len(cell)))
        of = owner[mine][first]
        # Linked sets differ in at most this many members.
        differ = sizes * (100 - percent) // percent
        # One shingle alone is often that of a common phrase: large sets mostly have buckets enough without such.
        enough = np.bincount(of[held > 1], minlength=len(sizes)) > differ
        good = (held > 1) | (largest[of] < 128) | ~enough[of]
        of, bucket, content = of[good], bucket[first][good], content[good]
        keys.append(mix(content + (class_[of] << 32 | bucket).astype(np.uint64)))
        owners.append(of)
        few = np.flatnonzero(use & (np.bincount(of, minlength=len(sizes)) <= differ))
        # The first member in common comes after at most as many others as linked sets differ in.
        least = ranges(bounds[few], bounds[few] + np.minimum(differ[few] + 1, sizes[few]))
        keys.append(mix(mixed[least] + class_[owner[least]].astype(np.uint64)))
        owners.append(owner[least])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def class_step(percent: int) -> float:
    """Two to this power is the ratio of sizes between classes: at least that of linked sets, and a bit for rounding."""
    return max(0.25, 1.01 * np.log2(100 / percent))


def size_class(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sets of one class have sizes up to two to ``class_step`` times this number."""
    return np.ceil(np.log2(np.maximum(sizes, 8)) / class_step(percent)).astype(np.int64)


@any_columns("doc_id", "text")
def group_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Words are runs without ASCII white space, A-Z in lower case. A
    null text or one without words has no shingles and is linked with nothing.
    Rows with a null id take part; their group's id is the smallest other one,
    or null. The columns replace input columns of the same name.
    """
    ship_package(docs.sparkSession)
    texts_only = docs.select(F.col(text).alias("text"))

    def keys(batches):
        for _, texts in chunks(batches):
            members, bounds = shingle_sets(texts, shingle)
            key, owner = bucket_keys(members, bounds, percent)
            key, name = one_per_key(key, set_hashes(members, bounds)[owner])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(name.view(np.int64))], ["key", "id"])

    near = links_by_key(texts_only.mapInArrow(keys, "key bigint, id bigint"))

    def describe(_: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        members, bounds = shingle_sets(texts, shingle)
        return {"n_shingles": pa.array(np.diff(bounds)), "_set": pa.array(set_hashes(members, bounds).view(np.int64))}

    added = "n_shingles bigint, component_id bigint"
    kept = [c for c in without_names(docs, added) if c != text]
    found = materialize(with_text_columns(docs.select(*kept, F.col(doc_id).alias("_id"), text), describe,
                                          "n_shingles bigint, _set bigint", text).drop(text), "sets")

    def contents(marked: RepeatedCells) -> DataFrame:
        def wanted(batches):
            for part, texts in chunks(batches):
                members, bounds = shingle_sets(texts, shingle)
                names, one = np.unique(set_hashes(members, bounds), return_index=True)
                use = marked.repeated(names) & (np.diff(bounds)[one] > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[use].view(np.int64)), part.column("text").take(pa.array(one[use]))], ["id", "content"])

        return texts_only.mapInArrow(wanted, "id bigint, content string")

    linked = connect(near, contents, lambda texts: bucket_keys(*shingle_sets(texts, shingle), percent),
                     lambda texts: [shingle_sets(texts, shingle)], percent)
    grouped = found.join(linked.withColumnRenamed("id", "_set"), "_set", "left").withColumn(
        "_group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "_set")))
    grouped = materialize(grouped.select(*kept, "_id", "n_shingles", "_group"), "groups")
    first = materialize(grouped.where("_group IS NOT NULL").groupBy("_group").agg(F.min("_id").alias("component_id")),
                        "groups")
    return grouped.join(first, "_group", "left").select(
        *kept, "n_shingles", F.coalesce("component_id", "_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: distinct four-word shingles, and the first document of its group of near copies."""
    return group_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
