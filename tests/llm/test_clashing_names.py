"""Every document operator on made-up rows with columns that could clash with names used inside, nulls, repeated rows and no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from metricframe.llm import bytebpe, fingerprints, languages, leaks, licenses, manifest, personal, recounts
from metricframe.llm.jobs import rank_file

EXTRA = ["_id", "_plan", "_copy", "_text", "_doc", "_stays", "ids", "key", "id", "tid", "crc", "spans", "terms", "group", "label", "x", "kept", "size", "tree"]
WORDS = " ".join(f"word{i}" for i in range(70))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, WORDS, "en", "s", 5), (1, WORDS, "en", "s", 5), (2, WORDS + " a.b@mail.example.org", "en", "s", 5), (3, None, None, None, None),
            (None, "", "en", None, 0), (None, None, None, None, None), (4, "Licensed under the Apache License, Version 2.0.", "en", "t", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], schema)


def test_stages(spark, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, "")
            kept = out.collect()
            assert name == "token ids" or out.columns == docs.columns
            assert name == "token ids" or all(r["_plan"] == "_plan" and r["ids"] == "ids" for r in kept)


def test_operators(spark, docs):
    ranks = bytebpe.read_ranks(rank_file())
    items = docs.selectExpr("doc_id as item_id", "text", "id", "key")
    for table, n in ((docs, 7), (docs.limit(0), 0)):
        assert personal.sanitised(table).count() == n
        assert leaks.contaminated(table, items).count() == n
        assert manifest.proofs(table).filter("verified").count() == n
        assert bytebpe.encode(table, ranks).count() == n
        assert fingerprints.fingerprinted(table, {"text": "mark"}).filter("mark is not null").count() == n
        assert licenses.license_notices(table).count() == (n > 0)
        assert languages.with_language(table, languages.fit([("some words", "en")])).count() == n
        edited = table.selectExpr("*", "array(struct(0 as start, 0 as end, 'a' as new)) as edits")
        assert recounts.recounted(edited, ranks).filter("n_tokens_edited > 0").count() == n
