"""Periodic runs of words: stretches in which one phrase comes again and again.

A run of period ``p`` is a stretch in which words ``p`` apart are the same, with
no smaller period, that can't be extended on either side. Broken page templates,
stuck loggers and looping generators leave such stretches behind.

All factors (stretches of consecutive words) of one, two, four, eight ... words
get names, equal for equal factors of a text; a name is that of the pair of its
halves. Where a factor comes again no further away than it is long, the two
overlap or touch, and the distance is a period of all they cover. Inside a run
such successors follow each other in steps of the period, so neighbouring
positions with the same distance make up the whole run, up to both of its ends.
Distances of more than half the length up to the length are taken from each
length, so each period is found exactly once. Only factors that a text has twice
or more can have longer ones that do, so few are left after some doublings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtable.llm.arrays import Texts, joined_words, mix, word_hashes, words_of
from logtable.llm.tables import any_columns, with_text_columns

LEAST, TIMES = 24, 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"
ADDED = f"runs array<{RUN}>, collapsed_text string"


def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``values`` with ties as they stand, the sorted values' ranks, and how often each comes."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    rank = np.cumsum(new) - 1
    return order, rank, np.bincount(rank)


def find_runs(hashes: np.ndarray, bounds: np.ndarray, least: int = LEAST, times: int = TIMES) -> np.ndarray:
    """Rows of (start, length, period), by start, then period, of all runs with at least that length and repeats.

    Text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``; no run crosses two texts.
    ``times`` is 3 or more, so that a run covers two overlapping factors.
    """
    if times < 3:
        raise ValueError("runs need at least three periods")
    counts = np.diff(bounds)
    owner, end = np.repeat(np.arange(len(counts)), counts), np.repeat(bounds[1:], counts)
    found = [np.zeros((0, 3), np.int64)]
    at, names, size = np.arange(len(hashes)), mix(hashes + mix(owner.astype(np.uint64))), 1
    named = np.empty(len(hashes), np.int64)
    while len(at):
        order, rank, often = ranks(names)
        places = at[order]
        step = np.diff(places)
        next_ = np.flatnonzero((rank[1:] == rank[:-1]) & (step <= size) & (2 * step > size))
        start, period = places[next_], step[next_]
        order = np.argsort(start)
        start, period = start[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (period[1:] != period[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        length = start[last] - start[first] + size + period[first]
        long = length >= np.maximum(least, times * period[first])
        found.append(np.stack([start[first], length, period[first]], axis=1)[long])
        # Factors of twice the length: two repeated ones side by side.
        named[:] = -1
        repeated = often[rank] > 1
        named[places[repeated]] = rank[repeated]
        at = np.flatnonzero(named >= 0)
        at = at[at + 2 * size <= end[at]]
        at = at[named[at + size] >= 0]
        names = named[at] * len(often) + named[at + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


@any_columns("text")
def collapse_runs(docs: DataFrame, least: int = LEAST, times: int = TIMES, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``, in which only the first period of each run is left.

    Words are runs of characters without ASCII white space, numbered from 0. A
    run has at least ``least`` words and ``times`` periods. ``runs`` are ordered
    by start, then period. A word goes if any run has it after its first period;
    the others are joined by single spaces. A null, empty or blank text has no
    runs and an empty ``collapsed_text``. Each row is judged by itself, so
    repeated rows and null ids make no difference. The two columns replace input
    columns of the same name. Whole texts are used, whatever their length.
    """
    def collapse(_: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        words = words_of(texts)
        found = find_runs(word_hashes(texts, words), words.bounds, least, times)
        start, length, period = found.T
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.subtract.at(change, start + length, 1)
        bounds = np.searchsorted(start, words.bounds)
        inside = start - words.bounds[np.repeat(np.arange(len(texts)), np.diff(bounds))]
        runs = pa.StructArray.from_arrays([pa.array(inside), pa.array(length), pa.array(period)],
                                          ["start", "length", "period"])
        return {"runs": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs),
                "collapsed_text": joined_words(texts, words, np.cumsum(change[:-1]) == 0)}

    return with_text_columns(docs, collapse, ADDED, text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one repeated most often, and digests of all runs and of what is left.

    That run has the greatest length per period; of equal ones the first counts,
    then the one with the smaller period. Without runs its columns are null.
    """
    more = "CAST(r.length AS DECIMAL(38, 0)) * most.period > CAST(most.length AS DECIMAL(38, 0)) * r.period"
    found = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "most", F.expr(f"aggregate(runs, CAST(NULL AS {RUN}), (most, r) -> IF(most IS NULL OR {more}, r, most))"))
    return found.selectExpr(
        "doc_id", "CAST(size(runs) AS BIGINT) AS n_runs", "most.start", "most.length", "most.period",
        "1000 * most.length DIV most.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256")
