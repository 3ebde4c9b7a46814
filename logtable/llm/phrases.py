"""Collocations: phrases whose words come together far more often than apart.

Phrases are counted by length. A phrase can only be frequent if both phrases of
one word less inside it are, so each length counts just the places where that
holds; a filter of fixed size tells it, and lets a few others through.

Every task counts in a trie over word numbers: the root leads from a phrase's
first word to a hash table of the rest. A table that has grown too large bursts:
it becomes a node that leads from the second word on to smaller tables. When the
trie reaches its size limit, its largest subtrees are written out as sorted runs
and dropped. Spark deals the runs out by the beginning of the phrase and merges
them, so all counts of a phrase meet, whatever tasks they come from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtable.llm.arrays import (Texts, Words, byte_table, chunks, lowered, mix, rolling_hash, spans_hash, texts_of,
                                 word_hashes, words_of)
from logtable.llm.tables import RepeatedCells, read_table
from logtable.session import materialize, ship_package

LEAST, LONGEST, TOP = 30, 4, 2000
UNKNOWN = "und"
ENDS = b".,;:!?\n\v\f\r"
WORDS = byte_table(b" \t" + ENDS)
ENDED = bytes(b in ENDS for b in range(256))
# A table bursts at the first number of phrases; the trie is emptied to a half at the second.
BURST, HELD = 1 << 14, 1 << 19
COLUMNS, RUN = ["lang", "phrase", "a"], 1 << 16
# Parts into which the phrases with one beginning are dealt.
PARTS = 16
# Bytes of text that are counted together before they go into the trie.
CHUNK = 1 << 21
# Bits of the filter for each frequent phrase, and two to its greatest size in bits (256 MB).
BITS_EACH, MOST_BITS = 16, 31
# Word numbers have this many bits, so that the words after the first fit one 64-bit number.
BITS = 21


class Table(dict):
    """Counts by the packed numbers of a phrase's remaining words."""


class Node(dict):
    """Smaller tables by the number of the next word."""


class PhraseTrie:
    """Counts of phrases of ``size`` words (at most four), each word with its language."""

    def __init__(self, size: int):
        self.size, self.root, self.held = size, Node(), 0
        self.numbers: dict[int, int] = {}
        self.words: list[tuple[str, str]] = []

    def number(self, keys: np.ndarray, word: np.ndarray, texts: Texts, words: Words, langs: list[str]) -> np.ndarray:
        """Numbers for words with these hashes; ``word`` has the place of one word for each."""
        out = np.empty(len(keys), np.int64)
        owner, data = words.owner(), texts.data
        for i, (key, at) in enumerate(zip(keys.tolist(), word.tolist(), strict=True)):
            found = self.numbers.get(key)
            if found is None:
                found = self.numbers[key] = len(self.words)
                self.words.append((langs[owner[at]], data[words.starts[at]:words.ends[at]].tobytes().decode()))
            out[i] = found
        return out

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count phrases, given as rows of word numbers."""
        rest = np.zeros(len(phrases), np.int64)
        for i in range(1, self.size):
            rest |= phrases[:, i] << BITS * (i - 1)
        for first, key, count in zip(phrases[:, 0].tolist(), rest.tolist(), counts.tolist(), strict=True):
            table = self.root.get(first)
            if table is None:
                table = self.root[first] = Table()
            if type(table) is Node:
                table, key = table.setdefault(key & (1 << BITS) - 1, Table()), key >> BITS
            elif len(table) >= BURST and self.size > 2:
                self.root[first] = node = Node()
                for old, number in table.items():
                    node.setdefault(old & (1 << BITS) - 1, Table())[old >> BITS] = number
                table, key = node.setdefault(key & (1 << BITS) - 1, Table()), key >> BITS
            before = table.get(key)
            self.held += before is None
            table[key] = count + (before or 0)

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Write out the largest subtrees, as runs in the order of their phrases, until ``keep`` phrases are left."""
        sizes = {first: sum(map(len, below.values())) if type(below) is Node else len(below)
                 for first, below in self.root.items()}
        # The words that lead to each table, how many they are, and the table.
        tables: list[tuple[int, int, int, Table]] = []
        for first in sorted(sizes, key=sizes.__getitem__, reverse=True):
            if self.held <= keep:
                break
            self.held -= sizes[first]
            below = self.root.pop(first)
            tables += [(first, second, 2, table) for second, table in below.items()] if type(below) is Node \
                else [(first, 0, 1, below)]
        if not tables:
            return
        firsts, seconds, leading, counts = zip(*tables, strict=True)
        lengths = np.array([len(t) for t in counts])
        rest = np.fromiter(chain.from_iterable(counts), np.int64, lengths.sum())
        number = np.fromiter(chain.from_iterable(t.values() for t in counts), np.int64, lengths.sum())
        rest = rest << np.repeat(BITS * (np.array(leading) - 1), lengths) | np.repeat(seconds, lengths)
        phrases = [np.repeat(firsts, lengths)] + [rest >> BITS * i & (1 << BITS) - 1 for i in range(self.size - 1)]
        langs, words = (pa.array(c, pa.string()) for c in zip(*self.words, strict=True))
        place = np.empty(len(words), np.int64)
        place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort([place[p] for p in reversed(phrases)])
        for i in range(0, len(order), RUN):
            run = order[i:i + RUN]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(p[run])) for p in phrases], " ")
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(phrases[0][run])), phrase, pa.array(number[run])], COLUMNS)


def phrase_hashes(hashes: np.ndarray, langs: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on, in the language of that place; short of the end, zeros."""
    rolled = rolling_hash(hashes, size)
    return np.concatenate([mix(rolled + langs[:len(rolled)]), np.zeros(len(hashes) - len(rolled), np.uint64)])


def language_keys(column: pa.Array) -> np.ndarray:
    """A hash of each language's name, unlike that of the same name as a word: "de" in "es" is not "es" in "de"."""
    names = texts_of(column)
    return mix(spans_hash(names.data, names.offsets[:-1], names.offsets[1:]) + np.uint64(1))


def count_phrases(texts_only: DataFrame, size: int, shorter: RepeatedCells | None, least: int) -> DataFrame:
    """``lang``, ``phrase`` and its count ``a`` for phrases of ``size`` words found ``least`` times or more.

    ``shorter`` knows the phrases of one word less that are frequent. For single
    words, the empty phrase counts all words of a language.
    """
    def count(batches):
        trie, totals = PhraseTrie(size), Counter()
        for part, texts in chunks(batches, limit=CHUNK):
            texts, langs = lowered(texts), part.column("lang").to_pylist()
            words = words_of(texts, WORDS)
            owner, hashes = words.owner(), word_hashes(texts, words)
            lang_keys = language_keys(part.column("lang"))[owner]
            for lang, number in zip(langs, words.counts().tolist(), strict=True):
                totals[lang] += number
            # A piece ends at a mark or with its text.
            ends = np.concatenate([[0], np.cumsum(np.frombuffer(texts.data.tobytes().translate(ENDED), np.int8), dtype=np.int64)])
            piece = ends[words.starts] + owner
            last = len(hashes) - size + 1
            places = np.flatnonzero(piece[:max(last, 0)] == piece[size - 1:]) if last > 0 else np.zeros(0, np.int64)
            if shorter is not None:
                known = shorter.repeated(phrase_hashes(hashes, lang_keys, size - 1))
                places = places[known[places] & known[places + 1]]
            _, one, counts = np.unique(phrase_hashes(hashes, lang_keys, size)[places], return_index=True, return_counts=True)
            at = places[one][:, None] + np.arange(size)
            keys, word, back = np.unique(mix(hashes[at] + lang_keys[at]), return_index=True, return_inverse=True)
            if len(trie.words) + len(keys) >= 1 << BITS:
                yield from trie.spill(0)
                trie = PhraseTrie(size)
            numbers = trie.number(keys, at.ravel()[word], texts, words, langs)
            trie.add(numbers[back.reshape(at.shape)], counts)
            if trie.held > HELD:
                yield from trie.spill(HELD // 2)
        yield from trie.spill(0)
        if size == 1:
            yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array([""] * len(totals), pa.string()),
                                              pa.array(totals.values(), pa.int64())], COLUMNS)

    runs = texts_only.mapInArrow(count, "lang string, phrase string, a bigint")
    # Phrases that begin alike are merged side by side; those after a very common beginning, in several parts.
    last = F.pmod(F.hash(F.substring_index("phrase", " ", -1)), F.lit(PARTS if size > 1 else 1 << 30))
    dealt = runs.withColumn("start", F.hash("lang", F.substring_index("phrase", " ", size - 1), last)).repartition("start")
    return dealt.groupBy("start", "lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least).drop("start")


def filter_of(frequent: DataFrame, size: int) -> RepeatedCells:
    """A filter that tells places where these phrases of ``size`` words may be."""
    bits = min(max((BITS_EACH * frequent.count()).bit_length(), 16), MOST_BITS)

    def keys(batches):
        for part, texts in chunks(batches, "phrase"):
            words = words_of(texts, WORDS)
            hashes = phrase_hashes(word_hashes(texts, words), language_keys(part.column("lang"))[words.owner()], size)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[words.bounds[:-1]].view(np.int64))], ["key"])

    return RepeatedCells(frequent.select("lang", "phrase").mapInArrow(keys, "key bigint"), "key", bits - 1, 2, least=1)


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are taken with A-Z in lower case and cut into pieces at ``. , ; : ! ?``
    and line ends; phrases lie within one piece. Words are what spaces and tabs
    part. Candidates have 2 to ``longest`` (at most 4) words and are found ``a``
    times, ``least`` or more, overlaps included. Cut in two, the parts are found
    ``l`` and ``r`` times; the score ``2000000 * a / (l + r)``, rounded down, is
    that of the lowest-scoring cut, the first of equal ones. A candidate is left
    out if a longer one holds it and has at least 80 % of its count. Ties in the
    score go by ``a``, then by phrase. ``n`` counts all words of the language.

    A null language counts as "und", together with texts marked so; null and
    empty texts have no words. Repeated rows count each time. Other columns are ignored.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have two to four words")
    ship_package(docs.sparkSession)
    texts_only = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                             F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    words = materialize(count_phrases(texts_only, 1, None, least), "phrases")
    totals, levels = words.where("phrase = ''").selectExpr("lang", "a AS n"), [words.where("phrase != ''")]
    for size in range(2, longest + 1):
        levels.append(materialize(count_phrases(texts_only, size, filter_of(levels[-1], size - 1), least), "phrases"))
    known = levels[0].selectExpr("*", "1 AS size")
    for size, level in enumerate(levels[1:], 2):
        known = known.union(level.selectExpr("*", f"{size} AS size"))
    candidates = known.where("size > 1")

    cuts = candidates.selectExpr("*", "explode(sequence(1, size - 1)) AS k").selectExpr(
        "*", "substring_index(phrase, ' ', k) AS front", "substring_index(phrase, ' ', k - size) AS back")
    fronts, backs = known.selectExpr("lang", "phrase AS front", "a AS l"), known.selectExpr("lang", "phrase AS back", "a AS r")
    scored = cuts.join(fronts, ["lang", "front"]).join(backs, ["lang", "back"]).selectExpr(
        "lang", "phrase", "a", "struct(CAST(2000000 AS DECIMAL(38, 0)) * a DIV (l + r) AS score, k, l, r) AS cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = candidates.where("size > 2").selectExpr("*", "explode(sequence(2, size - 1)) AS length").selectExpr(
        "*", "explode(sequence(1, size - length + 1)) AS start").selectExpr(
        "lang", "array_join(slice(split(phrase, ' '), start, length), ' ') AS phrase", "a AS longer")
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").selectExpr("lang", "CAST(rank AS BIGINT) AS rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of each language among the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
