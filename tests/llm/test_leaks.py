"""Benchmark leaks against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from metricframe.llm import leaks

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    """(n_words, n_hit, items) per document, by comparing every window with every place."""
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for k in range(max(1, len(w) - 9)) if w else []:
                window = w[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        out[i] = (len(own), len(hit), sorted(found))
    return out


def found(spark, docs, items):
    rows = leaks.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["items"]) for r in rows) and len(rows) == len(docs)
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows}


@pytest.mark.parametrize("vocabulary", [3, 40, 2000])
def test_same_as_comparing_all_windows(spark, vocabulary):
    """Made-up texts; the fewer words there are, the more fingerprints and sequences repeat."""
    rng = random.Random(vocabulary)

    def text(n):
        return rng.choice([" ", ", ", "-"]).join(f"w{rng.randrange(vocabulary)}É"[:rng.choice([2, 9])] for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 2, 4, 7, 9, 10, 11, 25]))) for i in range(30)] + [(30, None), (5, text(12))]
    docs = [(i, " ".join([text(rng.randrange(30)), *(rng.choice(items)[1] or "" for _ in range(rng.randrange(3))), text(rng.randrange(30)).upper()]))
            for i in range(60)] + [(60, None), (61, ""), (62, " .,"), (63, items[3][1])]
    assert found(spark, docs, items) == plain(docs, items)


def test_odd_tables(spark):
    docs = [(1, "a b c"), (2, None)]
    assert found(spark, docs, []) == {1: (3, 0, []), 2: (0, 0, [])} == found(spark, docs, [(1, None), (2, "...")])
    assert found(spark, [], [(1, "a b")]) == {}
    rows = [(1, "one two three", "x", 1), (1, "one two three", "x", 1), (None, "One-two!", None, None)]
    own = spark.createDataFrame(rows, "doc_id long, text string, key string, item long")
    out = leaks.contaminated(own, spark.createDataFrame([(7, "one two")], "item_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"], r["items"]) for r in out) == [(0, 2, ["7"]), (1, 2, ["7"]), (1, 2, ["7"])]
