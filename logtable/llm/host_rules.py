"""Quality rules for documents and for the hosts they come from.

Every document is measured once. A host whose documents break the rules too
often loses all of them. Rates of small hosts are shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves, so that a host with
two bad documents of two is not judged like one with two thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logtable.llm.arrays import (Texts, byte_table, covered, lines_of, rolling_hash, spans_hash, windows, word_hashes,
                                 words_of)
from logtable.llm.tables import any_columns, read_table, with_text_columns, without_names
from logtable.session import materialize

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_lines bigint, "
            "n_repeat_words bigint")
VERDICT = "base_failed boolean, rule_failed boolean, host_rate double, kept boolean"
# Marks of markup and lists of codes rather than prose.
NOT_SYMBOL = byte_table(b"#*$%&|<>")


def measures(_: pa.RecordBatch, texts: Texts) -> dict[str, pa.Array]:
    """Counts of words, their characters, symbols, repeated lines and repeated three-word windows."""
    words = words_of(texts)
    n = len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[texts.offsets])

    # Code points are bytes that do not continue another one; white space is not part of a word.
    in_words = np.zeros(len(texts.data) + 1, np.int8)
    in_words[words.starts] += 1
    np.subtract.at(in_words, words.ends, 1)
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)
    symbols = np.frombuffer(texts.data.tobytes().translate(NOT_SYMBOL), np.int8) == 0

    lines = lines_of(texts, words)
    owner = lines.owner()
    repeats = in_text_counts(owner, spans_hash(texts.data, lines.starts, lines.ends))
    distinct = np.bincount(owner, weights=1.0 / repeats, minlength=n)

    at, counts = windows(words.bounds, 3)
    triples = rolling_hash(word_hashes(texts, words), 3)[at]
    found = in_text_counts(np.repeat(np.arange(n), counts), triples)
    repeated = covered(at[found > 1], 3, len(words.starts))
    total = np.concatenate([[0], np.cumsum(repeated)])[words.bounds]
    columns = {"n_words": words.counts(), "word_chars": per_text(in_words & ((texts.data & 0xC0) != 0x80)),
               "n_symbols": per_text(symbols), "n_dup_lines": lines.counts() - np.rint(distinct).astype(np.int64),
               "n_lines": lines.counts(), "n_repeat_words": np.diff(total)}
    return {name: pa.array(values.astype(np.int64)) for name, values in columns.items()}


def in_text_counts(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How often each value occurs in its text."""
    order = np.lexsort((values, owner))
    o, v = owner[order], values[order]
    new = np.append(True, (o[1:] != o[:-1]) | (v[1:] != v[:-1]))[:len(o)]
    group = np.cumsum(new) - 1
    out = np.empty(len(o), np.int64)
    out[order] = np.bincount(group, minlength=1)[group] if len(o) else 0
    return out


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules, or a share of symbols, repeated lines or a mean word length unlike prose."""
    mean = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words"))
            | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")) | ~mean.between(3, 12))


@any_columns("host", "text")
def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", worst_rate: float = 0.5) -> DataFrame:
    """``docs`` without ``text``, with its measures and the verdict ``kept``.

    A document is kept if it passes the base rules and its host's shrunk rate
    of documents that break any rule is at most ``worst_rate``. A null or empty
    text has no words and fails. Documents without a host are judged alone.
    Added columns replace input columns of the same name.
    """
    added = f"{MEASURES}, {VERDICT}"
    kept = [c for c in without_names(docs, added) if c != text]
    named = [F.col(host).alias("_host")]
    measured = with_text_columns(docs.select(*kept, text, *named), measures, MEASURES, text).drop(text)
    measured = materialize(measured.withColumn("base_failed", base_failed()).withColumn("rule_failed", rule_failed()),
                           "measures")
    hosts = materialize(measured.where("_host IS NOT NULL").groupBy("_host").agg(
        F.count("*").alias("n"), F.count_if("rule_failed").alias("failed")), "hosts")
    a, b = beta_prior(hosts)
    rates = hosts.select("_host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    good_host = F.coalesce(F.col("host_rate") <= worst_rate, F.lit(True))
    return measured.join(rates, "_host", "left").select(
        *kept, *[c.strip().split(" ")[0] for c in MEASURES.split(",")], "base_failed", "rule_failed", "host_rate",
        (~F.col("base_failed") & good_host).alias("kept"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution with the mean and spread of the hosts' failure rates.

    The spread is what remains of the rates' variance after that of drawing
    ``n`` documents. ``hosts`` has ``n`` and ``failed``.
    """
    row = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                    F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares")).first()
    if not row["n"]:
        return 1.0, 1.0
    mean = (row["failed"] + 0.5) / (row["n"] + 1)
    within = mean * (1 - mean)
    between = max(row["squares"] / row["n"] - (row["failed"] / row["n"]) ** 2 - within * row["hosts"] / row["n"], 0.0)
    strength = min(max(within / max(between, 1e-9) - 1, 1.0), 1000.0)
    return mean * strength, (1 - mean) * strength


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, whether it breaks the base rules, and whether it is kept."""
    return judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule_failed", "host_rate")
