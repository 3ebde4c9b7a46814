"""Whole columns of text as NumPy arrays: bytes, words and rolling hashes.

Executors get documents as Arrow batches. The functions here work on the UTF-8
bytes of many documents at once, so that no Python code runs per word or per
character. Hashes are 64-bit and the same in every task and at every position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
# Rolling hashes are made for this many positions at once.
RUN = 1 << 14

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(members: bytes) -> bytes:
    """A translation table for ``bytes.translate``: 0 for ``members``, 1 for every other byte."""
    return bytes(0 if b in members else 1 for b in range(256))


# Words between ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = byte_table(b" \t\n\v\f\r")
# Words of digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes({*range(128)} - {*b"0123456789abcdefghijklmnopqrstuvwxyz"}))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    moved = x >> np.uint64(30)
    x = x ^ moved
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= np.right_shift(x, np.uint64(27), out=moved)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= np.right_shift(x, np.uint64(31), out=moved)
    return x


class _Powers:
    """Powers of the base and of its inverse, grown as longer texts come."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up[:n], cls.down[:n]


def rolling_hash(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``values[i:i + size]`` for every ``i`` where that many are left.

    It doesn't depend on what comes before ``i``, so values are taken in runs that fit the processor's cache.
    """
    out = np.empty(max(len(values) - size + 1, 0), np.uint64)
    step = max(RUN, 4 * size)
    up, down = _Powers.upto(min(len(values), step + size) + 1)
    total, terms = np.zeros(len(up), np.uint64), np.empty(len(up), np.uint64)
    for i in range(0, len(out), step):
        run = values[i:i + step + size - 1]
        np.cumsum(np.multiply(run, up[:len(run)], out=terms[:len(run)]), out=total[1:len(run) + 1])
        found = np.subtract(total[size:len(run) + 1], total[:len(run) + 1 - size], out=terms[:len(run) + 1 - size])
        found *= down[:len(found)]
        out[i:i + step] = mix(found)
    return out


def rest_hash(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[i:ends[i]]`` for every ``i``."""
    up, down = _Powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[:-1]) * down[:-1] + (ends - np.arange(len(values))).astype(np.uint64))


@dataclass
class Texts:
    """Bytes of several texts, one after another: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of several texts: byte spans, and the range of words of each text in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column without copying them; null is an empty text."""
    wide = pa.types.is_large_string(column.type)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Batches cut into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = texts_of(batch.column(column)).offsets
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            part = batch.slice(first, last - first)
            yield part, texts_of(part.column(column))
            first = last


def lowered(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case."""
    return Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)


def words_of(texts: Texts, table: bytes = SPACED) -> Words:
    """Maximal runs of bytes that ``table`` maps to 1; no word crosses two texts."""
    inside = np.frombuffer(b"\0" + texts.data.tobytes().translate(table) + b"\0", np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word that runs on into the next text is cut there.
    cuts = np.unique(texts.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, taken eight bytes at a time over all spans at once."""
    eight = eight_bytes(data)
    left = ends - starts
    shift = (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)
    out = mix(np.where(left > 0, eight[starts] << shift, 0) + left.astype(np.uint64) * np.uint64(_BASE))
    at = np.flatnonzero(left > 8)
    # The longest come first, so those that go on are always the first ones.
    at = at[np.argsort(-left[at], kind="stable")]
    left, place, found = left[at], starts[at], out[at]
    steps = np.arange(8, min(left[0], 2048) if len(at) else 8, 8)
    going = np.searchsorted(-left, -steps, "left").tolist()
    whole = np.searchsorted(-left, -steps - 8, "right").tolist()
    for done, more, full in zip(steps.tolist(), going, whole, strict=True):
        value = eight[done:][place[:more]]
        if full < more:
            value[full:] <<= (8 * (done + 8 - left[full:more])).astype(np.uint64)
        value += found[:more] * np.uint64(_BASE)
        found[:more] = mix(value)
    out[at] = found
    # The few very long spans: one digest each.
    for i in at[:np.searchsorted(-left, -2048, "left")].tolist():
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return spans_hash(texts.data, words.starts, words.ends)


def lines_of(texts: Texts, words: Words) -> Words:
    """Lines (ended by a line feed or the text) that have a word, without their line feed."""
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.append(texts.offsets[:-1], feeds + 1), kind="stable")
    owner = np.sort(np.append(np.arange(len(texts)), np.searchsorted(texts.offsets, feeds, "right") - 1), kind="stable")
    ends = np.append(starts[1:] - 1, 0)[:len(starts)]
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    ends[last] = texts.offsets[1:][owner[last]]
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    return Words(starts[worded], ends[worded], np.searchsorted(owner[worded], np.arange(len(texts) + 1)))


def windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all windows of ``size`` elements that lie in one text, and their number per text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    skipped = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(len(skipped)) + skipped, counts


def first_in_text(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Indexes of the first occurrence of each distinct (owner, value), by owner and value."""
    order = np.lexsort((values, owner))
    o, v = owner[order], values[order]
    new = np.ones(len(order), bool)
    new[1:] = (o[1:] != o[:-1]) | (v[1:] != v[:-1])
    return order[new]


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in ``[start, start + size)`` for any start."""
    step = np.zeros(length + 1, np.int32)
    np.add.at(step, starts, 1)
    np.subtract.at(step, np.minimum(starts + size, length), 1)
    return np.cumsum(step[:-1]) > 0


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbours; ``size`` is a power of two."""
    if len(values) < size:
        return values[:0]
    step = 1
    while step < size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after another."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))


def strings(pieces: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow string column from its bytes one after another and the size of each value."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(pieces)))


def replace(part: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch without columns named as in ``new`` (in any case), then the new ones."""
    taken = {name.lower() for name in new}
    kept = [i for i, name in enumerate(part.schema.names) if name.lower() not in taken]
    return pa.RecordBatch.from_arrays([part.column(i) for i in kept] + list(new.values()),
                                      [part.schema.names[i] for i in kept] + list(new))


def joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The text of each document's ``kept`` words (one yes or no per word), joined by single spaces."""
    chosen = np.flatnonzero(kept)
    owner, lengths = words.owner()[chosen], (words.ends - words.starts)[chosen]
    first = np.ones(len(chosen), bool)
    first[1:] = owner[1:] != owner[:-1]
    # Every word comes with the byte before it, which becomes a space; a text's first word comes alone.
    sizes = lengths + ~first
    pieces = texts.data[ranges(words.starts[chosen] - ~first, words.ends[chosen])]
    pieces[(np.cumsum(sizes) - sizes)[~first]] = 0x20
    return strings(pieces, np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64))
