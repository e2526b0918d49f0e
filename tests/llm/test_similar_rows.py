"""Groups of similar texts where ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from metricframe.llm import jaccard

TEXTS = [" ".join(f"{c}{i}" for i in range(60)) for c in "abc"]


def test_null_ids_keep_their_group(spark):
    rows = [(None, TEXTS[0]), (7, TEXTS[0]), (5, TEXTS[0]), (3, TEXTS[0] + " more"), (None, TEXTS[1]), (9, TEXTS[2])]
    out = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=90).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in out) == [(0, 0), (0, 3), (3, 3), (5, 3), (7, 3), (9, 9)]


def test_one_row_of_each_group_stays(spark):
    rows = [(1, TEXTS[0], "x"), (1, TEXTS[0], "x"), (2, TEXTS[0] + " more", "x"), (2, TEXTS[1], "y"), (None, TEXTS[1], "y"), (None, TEXTS[2], "z")]
    out = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["source"]) for r in out) == [(0, TEXTS[2], "z"), (1, TEXTS[0], "x"), (2, TEXTS[1], "y")]
