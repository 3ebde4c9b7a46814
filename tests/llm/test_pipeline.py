"""The whole pipeline over stored documents."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_pipeline_on_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = run(spark, folder)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_position", "in_balance"]
    count = mixed.count()
    assert 0.5 * docs.count() < count < docs.count()
    assert mixed.select("mix_position").distinct().count() == count == mixed.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0
