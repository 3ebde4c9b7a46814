"""Language of documents, by a string kernel over the short character sequences that occur in them.

Two texts are alike if they contain the same sequences of one, two and three
bytes; how often doesn't count. Kernel ridge regression learns one score per
language from the kernel values against a few landmark texts (the Nyström
approximation), so scoring a batch of texts takes two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import Texts, byte_table, texts_of
from logtable.llm.tables import held_out, labelled_sample, read_table, with_text_columns

LENGTHS = (1, 2, 3)
# Labelled texts used per language, and how many texts in all serve as landmarks.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 200
RIDGE = 1e-3
UNKNOWN = "und"
ADDED = "lang_pred string, score double"
NOT_ASCII = byte_table(bytes(range(128)))


def grams(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of ``length`` bytes as a number, and where one lies within one text."""
    codes = texts.data.astype(np.int32)
    for k in range(1, length):
        codes[:-k or None] |= texts.data[k:].astype(np.int32) << (8 * k)
    whole = np.ones(len(codes), bool)
    for k in range(1, length):
        ends = texts.offsets[1:] - k
        whole[ends[ends >= texts.offsets[:-1]]] = False
    return codes, whole


@dataclass
class LanguageModel:
    """``columns[n]`` maps a sequence of ``n + 1`` bytes to its feature, 0 for one that no landmark has."""

    labels: list[str]
    vocabulary: list[np.ndarray]
    landmarks: np.ndarray = None
    weights: np.ndarray = None

    def __post_init__(self):
        self._columns = None

    def __getstate__(self):
        return self.__dict__ | {"_columns": None}

    def presence(self, texts: Texts) -> np.ndarray:
        """One row per text; rows of two texts multiply to their kernel value."""
        if self._columns is None:
            self._columns = [np.zeros(1 << (8 * n), np.int32) for n in LENGTHS]
            for column, codes in zip(self._columns, self.vocabulary, strict=True):
                column[codes] = np.arange(1, len(codes) + 1)
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        blocks = []
        for n, column, codes in zip(LENGTHS, self._columns, self.vocabulary, strict=True):
            found, whole = grams(texts, n)
            block = np.zeros((len(texts), len(codes) + 1), np.float32)
            block[owner, np.where(whole, column[found], 0)] = 1
            block = block[:, 1:]
            blocks.append(block / np.sqrt(np.maximum(block.sum(1, keepdims=True), 1) * len(LENGTHS)))
        return np.hstack(blocks)

    def scores(self, texts: Texts) -> np.ndarray:
        return self.presence(texts) @ self.landmarks.T @ self.weights


def lower(column: pa.Array) -> Texts:
    return texts_of(pc.utf8_lower(column))


def fit_languages(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on texts held in memory."""
    names = sorted(set(labels))
    if not names:
        return LanguageModel([], [])
    order = np.random.default_rng(0).permutation(len(texts))
    encoded = lower(pa.array([texts[i] for i in order], pa.large_string()))
    target = np.array([[labels[i] == name for name in names] for i in order], float)
    # Landmarks take turns over the languages.
    turn = np.zeros(len(order), np.int64)
    for column in target.T.astype(bool):
        turn[column] = np.arange(column.sum())
    chosen = np.argsort(turn, kind="stable")[:LANDMARKS]
    marks = lower(pa.array([texts[order[i]] for i in chosen], pa.large_string()))
    model = LanguageModel(names, [np.unique(codes[whole]) for codes, whole in (grams(marks, n) for n in LENGTHS)])
    model.landmarks = model.presence(marks)
    between = (model.landmarks @ model.landmarks.T).astype(float)
    values, vectors = np.linalg.eigh(between)
    useful = values > 1e-6 * values[-1] if values[-1] > 0 else values > 0
    root = vectors[:, useful] / np.sqrt(values[useful])
    rows = []
    for first in range(0, len(order), 100):
        at = encoded.offsets[first:first + 101]
        part = Texts(encoded.data[at[0]:at[-1]], at - at[0])
        rows.append(model.presence(part) @ model.landmarks.T)
    features = np.vstack(rows) @ root
    inner = features.T @ features + RIDGE * len(order) * np.eye(features.shape[1])
    model.weights = (root @ np.linalg.solve(inner, features.T @ target)).astype(np.float32)
    return model


def has_letter(column: pa.Array, texts: Texts) -> np.ndarray:
    """Texts with a letter of any script."""
    def any_of(table: bytes) -> np.ndarray:
        marked = np.frombuffer(texts.data.tobytes().translate(table), np.int8)
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[texts.offsets]) > 0

    ascii_letter = np.zeros(256, np.uint8)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = 1
    found = any_of(ascii_letter.tobytes())
    for i in np.flatnonzero(~found & any_of(NOT_ASCII)):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py())
    return found


def learn_languages(labelled: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text",
                    per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from about ``per_language`` whole texts of each language in ``labelled``."""
    known = labelled.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"),
                                                           F.col(text).alias("text"))
    rows = labelled_sample(known, "lang", "id", per_language).orderBy("id", "text").select("lang", "text").collect()
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null, has no letter, or meets a model without languages is
    ``und`` with score 0. The columns replace input columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        known, column = shared.value, part.column(text)
        usable = has_letter(column, texts)
        if not known.labels:
            usable[:] = False
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        else:
            scores = known.scores(lower(column))
            best, score = scores.argmax(1), np.clip(scores.max(1), 0, 1)
        names = np.array([*known.labels, UNKNOWN], object)[np.where(usable, best, -1)]
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(np.where(usable, score, 0.0), pa.float64())}

    return with_text_columns(docs, predict, ADDED, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; the held-out fifth is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held = held_out(F.col("doc_id"))
    model = learn_languages(docs.where(~held))
    return identify_languages(docs.select("doc_id", held.alias("held_out"), "text"), model).drop("text")
