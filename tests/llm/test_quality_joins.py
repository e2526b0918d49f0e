"""Each small table that a join sends to all tasks takes memory of the driver; the quality rules need few of them."""

from __future__ import annotations

from metricframe.llm import quality


def test_estimate_needs_few_joins(spark, monkeypatch):
    joins = []

    def counted(df, label, keep=quality.stored):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return keep(df, label)

    monkeypatch.setattr(quality, "stored", counted)
    # Made-up texts of 60 words, in two languages with two sources each.
    rows = [(i, " ".join(f"w{i * k % 997}" for k in range(1, 61)), f"l{i % 2}", f"s{i % 4}") for i in range(1, 41)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert 0 < quality.passing(docs).count() <= 40
    assert 10 <= sum(joins) <= 25
