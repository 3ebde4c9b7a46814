"""A quality score for documents, learned from labelled ones.

Each text is reduced to a few statistics of its words, lines and characters;
boosted trees turn them into the chance that a reader would call it good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.arrays import Texts, windows, word_hashes, words_of
from logtable.llm.boosted_trees import BoostedTrees, fit_trees
from logtable.llm.host_rules import in_text_counts, measures
from logtable.llm.tables import held_out, labelled_sample, read_table, with_text_columns
from logtable.session import materialize

# Labelled documents used per label.
ROWS_PER_LABEL = 10_000
# A document with at least this score is predicted to be good.
GOOD = 0.3


def byte_class(members: bytes) -> bytes:
    return bytes(int(b in members) for b in range(256))


UPPER, DIGIT = byte_class(bytes(range(65, 91))), byte_class(b"0123456789")
END, MARK = byte_class(b".!?"), byte_class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def statistics(part: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """One row of features per text; shares are of words, characters or lines."""
    counted = {name: values.to_numpy().astype(float) for name, values in measures(part, texts).items()}
    words, raw = words_of(texts), texts.data.tobytes()
    n = np.maximum(counted["n_words"], 1)
    size = np.maximum(np.diff(texts.offsets), 1)

    def share(table: bytes) -> np.ndarray:
        marked = np.frombuffer(raw.translate(table), np.int8)
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[texts.offsets]) / size

    owner, hashes = words.owner(), word_hashes(texts, words)
    often = in_text_counts(owner, hashes)
    distinct = np.bincount(owner, 1 / often, len(texts)) / n
    commonest = np.zeros(len(texts))
    np.maximum.at(commonest, owner, often)
    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(owner, lengths, len(texts)) / n
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths ** 2, len(texts)) / n - mean ** 2, 0))
    at, counts = windows(words.bounds, 2)
    same = np.bincount(np.repeat(np.arange(len(texts)), counts)[hashes[at] == hashes[at + 1]] if len(at) else [],
                       minlength=len(texts))
    return np.stack([
        counted["n_words"], counted["word_chars"] / n, counted["n_symbols"] / n,
        counted["n_dup_lines"] / np.maximum(counted["n_lines"], 1), counted["n_repeat_words"] / n,
        n / np.maximum(counted["n_lines"], 1), distinct, commonest / n, spread, same / n,
        share(UPPER), share(DIGIT), share(END), share(MARK)], 1)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                  text: str = "text", per_label: int = ROWS_PER_LABEL) -> BoostedTrees | None:
    """Trees fitted to about ``per_label`` documents of each label 0 and 1; None without any.

    The labels are sampled before their documents are looked up, so that texts
    without a sampled label are not moved. Statistics are worked out on the
    executors; only they come to the driver.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return None

    def measure(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        return {"features": pa.array(list(statistics(part, texts)), pa.list_(pa.float64()))}

    # Read back from files, the sample has a known size, by which Spark picks the join.
    chosen = materialize(labelled_sample(known, "label", "id", per_label), "labels")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    rows = with_text_columns(texts, measure, "features array<double>") \
        .select("label", "id", "features").orderBy("id").collect()
    if not rows:
        return None
    features, labels = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows], float)
    trees = fit_trees(features, labels)
    # The sample holds the labels in other shares than the documents do; correct the odds.
    shares = [counts.get(k, 0) / max((labels == k).sum(), 1) for k in (0, 1)]
    if all(shares):
        trees.base += float(np.log(shares[1] / shares[0]))
    return trees


def score_quality(docs: DataFrame, trees: BoostedTrees | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3 on).

    A null text is scored like an empty one. Without trees every score is 0.5.
    The columns replace input columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(part: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
        known = shared.value
        values = known.probability(statistics(part, texts)) if known else np.full(len(texts), 0.5)
        return {"score": pa.array(values), "predicted": pa.array((values >= GOOD).astype(np.int32))}

    return with_text_columns(docs, score, "score double, predicted int", text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; the held-out fifth is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    trees = learn_quality(docs.where("NOT held_out"), labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, trees).drop("text")
