"""Dataset manifests against a tree built in one piece."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from metricframe.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size long, received string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    i, text, lang, source, n, *_ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))


def tree(nodes):
    """The root, and the siblings of each leaf on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            start = k // 3 * 3
            path += [d for j, d in enumerate(nodes[start:start + 3], start) if j != k]
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], paths


def plain(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    out, subroots = {}, []
    for s in sources:
        own = sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf(r)))
        subroot, paths = tree([leaf(r) for r in own])
        subroots.append(subroot)
        out |= {r[0]: [leaf(r), subroot, len(subroots) - 1, path] for r, path in zip(own, paths, strict=True)}
    root, above = tree(subroots)
    return {i: (own, subroot, root, digest("".join(path + above[k]))) for i, (own, subroot, k, path) in out.items()}


@pytest.mark.parametrize(("n", "n_sources"), [(1, 1), (2, 2), (243, 1), (244, 1), (1500, 7), (1500, 300)])
def test_same_as_one_tree(spark, n, n_sources):
    rng = random.Random(n)
    names = [None, "", "é", "Z", *(f"s{i}" for i in range(n_sources))][:n_sources] if n_sources > 1 else ["only"]
    rows = [(i * 3, rng.choice([None, "", f"a\nb{i}", "ü"]), rng.choice([None, "en"]), rng.choice(names[:2] + names), rng.choice([None, i]), "t", 1, "") for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.replace("text", F.lit("\n"), F.lit("")))
    out = manifest.proofs(docs, received_text="received").collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in out} == plain(rows) and len(out) == n
    changed = {r[0] for r in rows if r[1] and "\n" in r[1]}
    assert {r["doc_id"] for r in out if not r["verified"]} == changed
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in out)


def test_odd_tables(spark):
    rows = [(None, None, None, None, None, "t", 1, "")] * 2 + [(4, "a", "b", "c", 5, "t", 1, "")] * 3
    out = manifest.proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 5 and all(r["verified"] for r in out)
    assert manifest.proofs(spark.createDataFrame([], SCHEMA)).count() == 0
