"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes what the one before it kept. All but the last give back the
columns of the documents; the last adds each document's place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.decontaminate import clean_documents
from logtable.llm.language import UNKNOWN, identify_languages, learn_languages
from logtable.llm.mixing import mix_sources
from logtable.llm.near_documents import group_documents
from logtable.llm.near_lines import drop_repeated_lines
from logtable.llm.tables import number_of, own_columns, read_table, set_apart
from logtable.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    found = identify_languages(set_apart(docs), learn_languages(docs), number_of(docs, "text"))
    return found.where(F.col("lang_pred") != UNKNOWN).select(own_columns(found, docs))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without a word go."""
    doc_id, text, n_chars = (number_of(docs, c) for c in ("doc_id", "text", "n_chars"))
    left = drop_repeated_lines(set_apart(docs), doc_id=doc_id, text=text).where("n_removed_lines = 0 OR n_removed_lines < n_lines")
    left = left.withColumn(n_chars, F.length(text).cast(docs.schema["n_chars"].dataType))
    return left.select(own_columns(left, docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies, which share 80 % of their five-word sequences."""
    groups = group_documents(docs.select("doc_id", "text"), shingle=5, percent=80)
    copies = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(materialize(copies, "copies"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their places in a mix by the square root of the sources' sizes."""
    return mix_sources(docs)


STAGES = [
    ("language", known_languages),
    ("line dedup", new_lines),
    ("near copies", one_of_each_group),
    ("decontamination", no_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
