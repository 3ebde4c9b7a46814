"""Connecting similar sets that are spread over a corpus.

Every set gets keys such that similar sets have a key in common. Sets with a
common key are gathered in one group, and the exact comparison within groups
decides. The sets of very large groups are compared key by key instead, and so
are those with keys that chance gives to few sets.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtable.llm.arrays import Texts, chunks, mix, ranges, texts_of
from logtable.llm.components import components
from logtable.llm.set_trie import links_between
from logtable.llm.tables import RepeatedCells
from logtable.session import materialize

# Members are hashes of this many bits, which leaves room to sort by set and member at once.
MEMBER_BITS = 44
# Makes the sorted sets of texts, one or more kinds of them: set ``i`` of a kind is ``members[bounds[i]:bounds[i + 1]]``.
# Only sets of one kind are compared; a text may have an empty set, which is like no other.
SetsOf = Callable[[Texts], list[tuple[np.ndarray, np.ndarray]]]
# Makes keys, of which similar sets have one in common, and the text of each key.
KeysOf = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
# Groups of up to this many sets are compared as a whole.
WHOLE = 2048

# Buckets are compared once this many sets are gathered; those with more sets than the second number use a prefix tree.
TOGETHER, CROWD = 4096, 64
# Sketches are compared in buckets of up to this many sets.
SKETCHED = 512


def distinct_members(owner: np.ndarray, hashes: np.ndarray, sets: int) -> tuple[np.ndarray, np.ndarray]:
    """The members of each set without repeats, in order: set ``i`` is ``members[bounds[i]:bounds[i + 1]]``."""
    if sets >= 1 << (63 - MEMBER_BITS):
        raise ValueError("too many sets at once")
    joined = (owner.astype(np.uint64) << np.uint64(MEMBER_BITS)) | (hashes >> np.uint64(64 - MEMBER_BITS))
    # Sorting is several times faster here than np.unique, which hashes first.
    joined.sort()
    joined = joined[np.concatenate([[True], joined[1:] != joined[:-1]])[:len(joined)]]
    bounds = np.searchsorted(joined, np.arange(sets + 1, dtype=np.uint64) << np.uint64(MEMBER_BITS))
    return (joined & np.uint64((1 << MEMBER_BITS) - 1)).astype(np.int64), bounds


def int_lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(values.astype(np.int64)))


def one_per_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and ids that connect the same ids, with one id for each of the given keys.

    The other ids of a key get a key of their own with that one, so however many
    sets have a key, a chunk of the corpus adds one row to it.
    """
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    first = ids[new][np.cumsum(new) - 1]
    more = ids != first
    pair, at = np.unique(mix(first[more] + mix(ids[more])), return_index=True)
    return np.concatenate([keys[new], pair, pair]), np.concatenate([ids[new], first[more][at], ids[more][at]])


def links_by_key(keyed: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids with a common key; ``keyed`` has ``key`` and ``id``.

    The rows are moved once, whatever share of the keys is common.
    """
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches):
        last_key, last_first = None, None
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            if not len(keys):
                continue
            new = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
            # Place 0 stands for the key that the last batch ended in.
            first = np.concatenate([[ids[0] if last_first is None else last_first], ids[new]])[np.cumsum(new)]
            last_key, last_first = keys[-1], first[-1]
            found = ids != first
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(first[found])], ["a", "b"])

    return keyed.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def links_of_lists(found: DataFrame) -> DataFrame:
    """The same for ``found`` with ``id`` and a list of ``keys``, few of which belong to one id only."""
    keyed = materialize(found.select("id", F.explode("keys").alias("key")).distinct(), "keys")
    least = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return keyed.join(least, "key").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))


def connect(near: DataFrame, contents: Callable[[RepeatedCells], DataFrame], keys_of: KeysOf, sets_of: SetsOf,
            percent: int) -> DataFrame:
    """``id`` and ``component`` of all sets linked with another one.

    ``near`` has links ``a``, ``b`` between ids (evenly spread hashes of sets)
    that connect at least all similar sets. ``contents`` gives ``id`` and
    ``content``, the text of at least the sets whose id is marked. Texts are moved
    instead of sets, which are several times larger; ``sets_of`` makes the sets.
    """
    groups = components(near).withColumnsRenamed({"node": "id", "component": "group"})
    marked = RepeatedCells(groups, "id", 26, 1, least=1)
    found = materialize(groups.join(contents(marked), "id").dropDuplicates(["id"]), "near-sets")
    tasks = int(near.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = without_chains(found, keys_of).repartition(tasks, "group").sortWithinPartitions("group", "id")
    return components(gathered.mapInArrow(lambda batches: compare(batches, sets_of, percent), "a bigint, b bigint")) \
        .withColumnRenamed("node", "id")


def without_chains(found: DataFrame, keys_of: KeysOf, whole: int = WHOLE) -> DataFrame:
    """``found`` (``id``, ``group``, ``content``) with groups of more than ``whole`` sets dealt out by common key.

    Sets that share a passage with one set and another passage with the next form
    chains, which take in more and more of a growing corpus. Similar sets have a
    key in common, so it is enough to compare the sets of each key.
    """
    large = materialize(found.groupBy("group").count().where(F.col("count") > whole).select("group"), "large-groups")
    if large.isEmpty():
        return found

    def keyed(batches):
        for part, texts in chunks(batches, "content"):
            keys, owner = keys_of(texts)
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), pa.array(keys.view(np.int64))], ["id", "key"])

    chained = found.join(large, "group").select("id", "content")
    buckets = shared_keys(chained.mapInArrow(keyed, "id bigint, key bigint")).withColumnRenamed("key", "group")
    return found.join(large, "group", "left_anti").unionByName(buckets.join(chained, "id"))


def compare(batches, sets_of: SetsOf, percent: int):
    """Links within each run of rows of one group."""
    open_group, ids, sets = None, [], []

    def finish() -> pa.RecordBatch:
        at, pairs = np.array(ids, np.int64), [np.zeros((0, 2), np.int64)]
        for kind in zip(*sets, strict=True):
            filled = np.array([i for i, one in enumerate(kind) if len(one)], np.int64)
            if len(filled) > 1:
                links = links_between([kind[i] for i in filled], percent)
                pairs.append(filled[np.array(links, np.int64).reshape(-1, 2)])
        pairs = np.concatenate(pairs)
        return pa.RecordBatch.from_arrays([pa.array(at[pairs[:, 0]]), pa.array(at[pairs[:, 1]])], ["a", "b"])

    for part, texts in chunks(batches, "content"):
        kinds = sets_of(texts)
        groups, names = part.column("group").to_numpy(), part.column("id").to_numpy()
        for i in range(part.num_rows):
            if groups[i] != open_group:
                if len(sets) > 1:
                    yield finish()
                open_group, ids, sets = groups[i], [], []
            elif ids[-1] == names[i]:
                # A set counts once in its group.
                continue
            ids.append(names[i])
            sets.append([members[bounds[i]:bounds[i + 1]].copy() for members, bounds in kinds])
    if len(sets) > 1:
        yield finish()


def shared_keys(keyed: DataFrame) -> DataFrame:
    """Which ids have a key in common: ``key`` and ``id``, each pair once.

    Similar sets mostly share many keys. Buckets with the same smallest id are
    therefore taken together, under that id: at most as many as a set has keys.
    """
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shared(batches):
        # The last row waits for the next batch, together with whether its key was shared already.
        keys, ids, before = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column("key").to_numpy()])
                ids = np.concatenate([ids, batch.column("id").to_numpy()])
            if not len(keys):
                continue
            same = keys[1:] == keys[:-1]
            new = np.concatenate([[True], ~same | (ids[1:] != ids[:-1])])
            keys, ids = keys[new], ids[new]
            same = np.concatenate([[before], keys[1:] == keys[:-1], [False]])
            use = same[1:] | same[:-1]
            last = len(keys) if batch is None else len(keys) - 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[:last][use[:last]]), pa.array(ids[:last][use[:last]])], ["key", "id"])
            keys, ids, before = keys[last:], ids[last:], bool(same[last])

    # Sorting by one number is much faster than by two; ids that are left twice go at the end.
    found = materialize(keyed.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(
        shared, "key bigint, id bigint"), "shared-keys")
    first = found.groupBy("key").agg(F.min("id").alias("first"))
    return found.join(first, "key").select(F.col("first").alias("key"), "id").distinct()


def without_strangers(buckets: DataFrame, sketches: DataFrame, least: int) -> DataFrame:
    """``buckets`` (``key``, ``id``) without sets whose sketch is unlike that of all others with the key.

    ``sketches`` has ``id`` and ``sketch``, and may have a set several times. Like sketches have ``least``
    bytes in common; a set without a sketch is like any. Chance gives more and more sets of a growing corpus
    a common key, and a sketch is much smaller than a set.
    """
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def familiar(keys: np.ndarray, ids: np.ndarray, sketch: pa.Array) -> pa.RecordBatch:
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
        keys, ids, sketch = keys[new], ids[new], sketch.filter(pa.array(new))
        known = sketch.is_valid().to_numpy(zero_copy_only=False)
        bytes_ = np.zeros((len(keys), max(texts_of(sketch).offsets[-1] // max(known.sum(), 1), 1)), np.uint8)
        bytes_[known] = texts_of(sketch).data.reshape(known.sum(), -1) if known.any() else 0
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        after = np.repeat(starts + sizes, sizes) - np.arange(len(keys))
        kept = np.repeat(sizes > SKETCHED, sizes)
        one = np.flatnonzero(~kept)
        for step in range(1, SKETCHED):
            one = one[after[one] > step]
            if not len(one):
                break
            a = one[~(kept[one] & kept[one + step])]
            b = a + step
            like = ~(known[a] & known[b]) | ((bytes_[a] == bytes_[b]).sum(1) >= least)
            kept[a[like]] = kept[b[like]] = True
        return pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(ids[kept])], ["key", "id"])

    def keep(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < TOGETHER:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            # The last key may go on in the next batch.
            keys = rows.column("key").to_numpy()
            whole = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
            if whole:
                yield familiar(keys[:whole], rows.column("id").to_numpy()[:whole], rows.column("sketch")[:whole])
            waiting = [rows.slice(whole)]
        if sum(b.num_rows for b in waiting):
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            yield familiar(rows.column("key").to_numpy(), rows.column("id").to_numpy(), rows.column("sketch"))

    return buckets.join(sketches, "id", "left").select("key", "id", "sketch").repartition(tasks, "key") \
        .sortWithinPartitions("key", "id").mapInArrow(keep, "key bigint, id bigint")


def link_buckets(buckets: DataFrame, contents: DataFrame, set_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
                 percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets with a common key, compared within each key.

    ``buckets`` has ``key`` and ``id``, ``contents`` at least the ``content`` of
    every ``id`` there, and may have it several times.
    """
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = buckets.join(contents.groupBy("id").agg(F.any_value("content").alias("content")), "id") \
        .repartition(tasks, "key").sortWithinPartitions("key", "id")

    def compare_buckets(batches):
        keys, ids, sets = [], [], []
        for part, texts in chunks(batches, "content"):
            members, bounds = set_of(texts)
            for key, one, low, high in zip(part.column("key").to_pylist(), part.column("id").to_pylist(),
                                           bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if keys and key != keys[-1] and len(keys) >= TOGETHER:
                    yield linked(keys, ids, sets, percent)
                    keys, ids, sets = [], [], []
                keys.append(key)
                ids.append(one)
                sets.append(members[low:high])
        yield linked(keys, ids, sets, percent)

    return gathered.mapInArrow(compare_buckets, "a bigint, b bigint").distinct()


def linked(keys: list[int], ids: list[int], sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Links within each bucket; the sets of a bucket stand side by side.

    In each round, every bucket compares one set with all that no link has
    reached yet. Those found are next, so similar sets take few rounds. Large
    buckets of different sets go into a prefix tree instead.
    """
    at, pairs = np.array(ids, np.int64), [np.zeros((0, 2), np.int64)]
    names = np.array(keys, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[:len(names)])
    ends = np.append(starts[1:], len(names))[:len(starts)]
    sizes = np.array([len(s) for s in sets], np.int64)
    for low, high in zip(starts, ends, strict=True):
        if high - low > CROWD:
            links = np.array(links_between(sets[low:high], percent), np.int64).reshape(-1, 2)
            pairs.append(links + low)
    small = ends - starts <= CROWD
    starts, ends = starts[small], ends[small]
    bucket = np.full(len(sets), -1)
    bucket[ranges(starts, ends)] = np.repeat(np.arange(len(starts)), ends - starts)
    # The next set to compare in each bucket, and those that wait for their turn after it.
    queues: list[list[int]] = [[int(low)] for low in starts]
    bucket[starts] = -1
    fresh = starts.copy()
    flat = np.concatenate([np.zeros(0, np.int64), *sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    open_ = np.arange(len(starts))
    while len(open_):
        chosen = np.array([queues[b].pop() for b in open_])
        rest = np.flatnonzero(np.isin(bucket, open_))
        place = np.empty(len(starts), np.int64)
        place[open_] = np.arange(len(open_))
        mine = place[bucket[rest]]
        # A member with the number of its bucket: is it in the chosen set of that bucket?
        wanted = np.sort(np.repeat(np.arange(len(open_)), sizes[chosen]) << MEMBER_BITS | flat[ranges(bounds[chosen], bounds[chosen + 1])])
        asked = np.repeat(mine, sizes[rest]) << MEMBER_BITS | flat[ranges(bounds[rest], bounds[rest + 1])]
        hit = wanted[np.minimum(np.searchsorted(wanted, asked), max(len(wanted) - 1, 0))] == asked if len(wanted) else asked < 0
        common = np.bincount(np.repeat(np.arange(len(rest)), sizes[rest]), weights=hit, minlength=len(rest)).astype(np.int64)
        near = 100 * common >= percent * (sizes[rest] + sizes[chosen[mine]] - common)
        pairs.append(np.stack([chosen[mine[near]], rest[near]], axis=1))
        for i in rest[near].tolist():
            queues[bucket[i]].append(i)
            bucket[i] = -1
        still = []
        for b in open_.tolist():
            # A bucket goes on while it has sets that no link has reached.
            while fresh[b] < ends[b] and bucket[fresh[b]] < 0:
                fresh[b] += 1
            if fresh[b] < ends[b]:
                if not queues[b]:
                    queues[b].append(int(fresh[b]))
                    bucket[fresh[b]] = -1
                still.append(b)
        open_ = np.array(still, np.int64)
    pairs = np.concatenate(pairs)
    return pa.RecordBatch.from_arrays([pa.array(at[pairs[:, 0]]), pa.array(at[pairs[:, 1]])], ["a", "b"])
