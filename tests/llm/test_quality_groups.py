"""The outlier test of the quality rules on groups of few documents, and by each statistic alone."""

from __future__ import annotations

import random

import pytest

from metricframe.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def kept(spark):
    """Ids kept of made-up prose in one large source (ids below 300) and of single documents added to it or to small sources."""
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n)]

    rows = [(i, "\n".join(" ".join(words(10)) for _ in range(10)), "en", "s") for i in range(300)]
    rows += [(300 + i, " ".join(words(80)), "en", f"small{i % 5}") for i in range(20)]
    rows += [(400, " ".join(f"{w}###$$$%%%" for w in words(80)), "en", "small1")]
    phrase = " ".join(words(48))
    rows += [(500, f"{phrase[:len(phrase) // 2]} {phrase[:len(phrase) // 2]} " + " ".join(words(52)), "en", "s")]
    rows += [(501, "\n".join([*(" ".join(words(12)) for _ in range(10)), *["ab cd"] * 21]), "en", "s")]
    stats = quality.statistics(spark.createDataFrame(rows, SCHEMA), keep=("doc_id",))
    assert stats.filter("doc_id >= 300 and base_failed").count() == 0
    return {r["doc_id"] for r in quality.judged(stats, quality.fit(stats)).filter("kept").collect()}


def test_small_sources_are_tested(kept):
    assert 400 not in kept and len(kept & set(range(320))) > 315


def test_each_share_can_reject_alone(kept):
    assert not kept & {500, 501}
