"""Training samples of languages that have long documents only."""

from __future__ import annotations

from pyspark.sql import functions as F

from metricframe.llm import languages


def test_long_documents_are_sampled_by_passages(spark):
    rows = [(1, "kobolo romoto " * 5000, "oo"), (2, "banana cabana", "aa")]
    sample = languages.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    assert [lang for _, lang in sample] == ["aa", "oo"] and sample[0][0] == "banana cabana"
    assert languages.SAMPLE_CHARS <= len(sample[1][0]) < languages.SAMPLE_CHARS + languages.PASSAGES
