"""Finding benchmark items in training documents, and removing documents that hold them.

A document contains an item where ten consecutive words of both are equal; an
item of fewer words has to occur as a whole. Each task indexes its documents
with a suffix array over words and looks up every suffix of every item by
binary search, which also gives the longest verbatim match. Words that no item
has can't be part of a match, so only stretches of item words are indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import (ALPHANUMERIC, Texts, Words, covered, lowered, ranges, rest_hash, texts_of,
                                 windows, word_hashes, words_of)
from logtable.llm.tables import read_table, with_text_columns
from logtable.session import materialize

WINDOW = 10
# Items are sent to every task, about this many bytes of text at a time; their index is some six times larger.
ITEM_BYTES = 16 << 20
ADDED = "n_words bigint, n_hit bigint, longest_match int, matches array<struct<at:int,words:int>>, items array<string>"


@dataclass
class Items:
    """Distinct suffixes of the items, cut from one array of word numbers.

    Suffix ``i`` is ``ids[starts[i]:starts[i] + sizes[i]]``; its first
    ``needed[i]`` words have to occur (0: none, it is too short a rest).
    ``owners`` lists the items (as indexes of ``names``) that begin a window
    equal to that of suffix ``i``, between ``bounds[i]`` and ``bounds[i + 1]``.
    """

    names: list[str]
    vocabulary: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    needed: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


def index_items(names: list[str], texts: list[str | None], window: int = WINDOW) -> Items:
    folded = lowered(texts_of(pa.array(texts, pa.large_string())))
    words = words_of(folded, ALPHANUMERIC)
    hashes = word_hashes(folded, words)
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    owner, counts = words.owner(), words.counts()
    starts = np.arange(len(ids))
    sizes = words.bounds[1:][owner] - starts
    short = counts[owner] < window
    first = starts == words.bounds[:-1][owner]
    needed = np.where(short, np.where(first, sizes, 0), np.where(sizes >= window, window, 0))
    keep = np.flatnonzero(needed)
    # Equal suffixes are searched once; each item that has one is remembered.
    _, one, group = np.unique(rest_hash(hashes, words.bounds[1:][owner])[keep], return_index=True, return_inverse=True)
    one = keep[one]
    pairs = np.unique(group * max(len(names), 1) + owner[keep])
    return Items(names, vocabulary, (ids + 1).astype(np.int64), one, sizes[one], needed[one],
                 pairs % max(len(names), 1), np.searchsorted(pairs, np.arange(len(one) + 1) * max(len(names), 1)))


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` or more numbers that follow, by prefix doubling."""
    _, rank = np.unique(ids, return_inverse=True)
    known = 1
    while known < depth and len(ids) > known:
        after = np.zeros(len(ids), np.int64)
        after[:-known] = rank[known:] + 1
        names, rank = np.unique(rank * (len(ids) + 1) + after, return_inverse=True)
        known *= 2
        if len(names) == len(ids):
            break
    return np.argsort(rank, kind="stable")


def search(ids: np.ndarray, order: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each item suffix occurs: ``order[low:high]`` for its needed words.

    Then the length and position of its longest match at every place: the search
    narrows the range word by word, and what falls out of it has matched so far.
    A suffix that only occurs after the item's word before it is part of longer
    matches everywhere, so it is not followed further.
    """
    count = len(items.starts)
    low, high = np.zeros(count, np.int64), np.zeros(count, np.int64)
    best_size, best_at = [], []
    live = np.arange(count)
    lo, hi = np.zeros(count, np.int64), np.full(count, len(order))
    padded = np.append(ids, 0)
    place = np.full(len(items.ids) + 1, -1)
    place[items.starts] = live
    longer = place[items.starts - 1]
    longer[items.sizes[longer] != items.sizes + 1] = -1
    depth = 0
    while len(live):
        word = items.ids[items.starts[live] + depth]

        def bound(from_, to, beyond, word=word, depth=depth):
            from_, to = from_.copy(), to.copy()
            while (open_ := from_ < to).any():
                middle = (from_ + to) // 2
                found = padded[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(ids))]
                less = open_ & (found <= word if beyond else found < word)
                from_ = np.where(less, middle + 1, from_)
                to = np.where(open_ & ~less, middle, to)
            return from_

        new_lo = bound(lo, hi, False)
        new_hi = bound(new_lo, hi, True)
        depth += 1
        some = new_lo < new_hi
        reached = some & (items.needed[live] == depth)
        low[live[reached]], high[live[reached]] = new_lo[reached], new_hi[reached]
        full = some & (items.sizes[live] == depth)
        beyond = items.needed[live] < depth
        # Positions that match up to the word before, and those that match the whole suffix.
        for which, a, b, size in ((beyond, lo, new_lo, depth - 1), (beyond, new_hi, hi, depth - 1),
                                  (full, new_lo, new_hi, depth)):
            best_at.append(ranges(a[which], b[which]))
            best_size.append(np.full(len(best_at[-1]), size))
        go = some & ~full
        occurs = np.zeros(count + 1, np.int64)
        occurs[live] = new_hi - new_lo
        go &= (items.needed[live] + 1 != depth) | (occurs[longer[live]] != high[live] - low[live])
        live, lo, hi = live[go], new_lo[go], new_hi[go]
    return low, high, np.concatenate(best_size), order[np.concatenate(best_at)]


def match(texts: Texts, items: Items, before: pa.RecordBatch | None = None) -> dict[str, pa.Array]:
    """Hit words, items and matches of each text, as columns; those of other items that ``before`` has are added."""
    folded = lowered(texts)
    words = words_of(folded, ALPHANUMERIC)
    n = len(texts)
    hit, longest = np.zeros(len(words.starts), bool), np.zeros(n, np.int32)
    pairs = np.zeros(0, np.int64)
    if len(items.starts) and len(words.starts):
        ids, place = item_words(word_hashes(folded, words), words, items)
        if len(ids):
            order = suffix_array(ids, int(items.sizes.max()))
            low, high, size, at = search(ids, order, items)
            owner = words.owner()
            for needed in np.unique(items.needed):
                mine = items.needed == needed
                hit |= covered(np.unique(place[order[ranges(low[mine], high[mine])]]), int(needed), len(hit))
            np.maximum.at(longest, owner[place[at]], size)
            suffix = np.repeat(np.arange(len(low)), high - low)
            found = np.unique(owner[place[order[ranges(low, high)]]] * len(low) + suffix)
            text, suffix = found // len(low), found % len(low)
            named = items.owners[ranges(items.bounds[suffix], items.bounds[suffix + 1])]
            pairs = np.unique(np.repeat(text, np.diff(items.bounds)[suffix]) * len(items.names) + named)
    count = max(len(items.names), 1)
    named_text, names = pairs // count, np.array([*items.names, ""], object)[pairs % count]
    if before is not None:
        spans, known = before.column("matches"), before.column("items")
        at, size = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in spans.flatten().flatten())
        at = at + np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy(zero_copy_only=False))
        hit[ranges(at, at + size)] = True
        longest = np.maximum(longest, before.column("longest_match").to_numpy())
        named_text = np.append(named_text, np.repeat(np.arange(n), known.value_lengths().to_numpy(zero_copy_only=False)))
        order = np.argsort(named_text, kind="stable")
        named_text = named_text[order]
        names = np.append(names, known.flatten().to_numpy(zero_copy_only=False))[order]
    owner = words.owner()
    edge = hit & np.concatenate([[True], ~hit[:-1] | (owner[1:] != owner[:-1])])[:len(hit)]
    run = np.cumsum(edge)[hit] - 1
    first = np.flatnonzero(edge)
    spans = pa.StructArray.from_arrays([pa.array((first - words.bounds[owner[first]]).astype(np.int32)),
                                        pa.array(np.bincount(run, minlength=len(first)).astype(np.int32))],
                                       ["at", "words"])
    return {
        "n_words": pa.array(words.counts()), "n_hit": pa.array(np.bincount(owner[hit], minlength=n)),
        "longest_match": pa.array(longest), "matches": lists(np.bincount(owner[first], minlength=n), spans),
        "items": lists(np.bincount(named_text, minlength=n), pa.array(names, pa.string())),
    }


def lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def item_words(hashes: np.ndarray, words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words in stretches long enough for a match, with zeros between, and where they stand."""
    at = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    known = items.vocabulary[at] == hashes
    least = int(items.needed.min())
    full = np.concatenate([[0], np.cumsum(known)])
    start, _ = windows(words.bounds, least)
    use = covered(start[full[start + least] - full[start] == least], least, len(hashes))
    place = np.flatnonzero(use)
    owner = words.owner()[place]
    new = np.concatenate([[False], (np.diff(place) > 1) | (owner[1:] != owner[:-1])])[:len(place)]
    gaps = np.flatnonzero(new)
    return np.insert(at[place] + 1, gaps, 0), np.insert(place, gaps, -1)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` with what they share with ``items``.

    Words are runs of ASCII letters and digits and of any other character beyond
    ASCII, compared without the case of A-Z. ``n_hit`` counts the words of the
    document inside matches, ``matches`` locates them, ``longest_match`` is the
    most words in a row shared with one item, and ``items`` names the items. A
    null text has no words; an item without an id is named by an empty string.
    Rows of ``items`` with one id are one item. The columns replace input
    columns of the same name.

    The items go to every task. Those with more than ``item_bytes`` bytes of text
    are taken in several passes over the documents, each with a part of the items.
    """
    wanted = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                          F.col(item_text).alias("item")).where("item IS NOT NULL")
    size = wanted.agg(F.sum(F.octet_length("item") + F.octet_length("name"))).first()[0] or 0
    passes = max(-(-size // item_bytes), 1)
    found = docs
    for number in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("name", "item"), F.lit(passes)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            index_items([r["name"] for r in rows], [r["item"] for r in rows], window))

        def mark(part: pa.RecordBatch, texts: Texts, shared=shared, first=number == 0) -> dict[str, pa.Array]:
            return match(texts, shared.value, None if first else part)

        found = with_text_columns(found, mark, ADDED, text, 4 << 20)
        if number < passes - 1:
            # Stored, so that tasks hold one part of the items at a time.
            found = materialize(found, "matches")
            shared.unpersist()
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item, with their own columns."""
    marked = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    column = f"c{docs.columns.index(text)}"
    return find_items(marked, items, text=column).where("n_hit = 0").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in matches with benchmark items, and with which items."""
    found = find_items(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                       read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")
