"""The steps one after another on the odd documents."""

import os

from corpus_pipeline import STAGES, run


def test_steps_take_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = {}
    for name, stage in STAGES[:3]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        counts[name] = (docs.count(), after.count())
        docs = after
    assert 0.8 * counts["quality classifier"][0] < counts["quality classifier"][1] < counts["quality classifier"][0]
    assert counts["near duplicates"][1] < counts["near duplicates"][0]
    assert counts["secrets"][0] == counts["secrets"][1]
    assert docs.where("text like '%[secret]%'").count() > 0
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, data_root):
    result = run(spark, os.path.join(data_root, "sf0.001"))
    assert result.columns == ["doc_id", "lang", "source", "ids", "decoded", "n_tokens"]
    assert result.where("n_tokens > 0").count() > 50
