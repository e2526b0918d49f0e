"""Terms that give identifiers away, on small made-up texts."""

from __future__ import annotations

import random

from metricframe.llm import personal


def test_telling_terms_of_rare_entities_are_marked_everywhere(spark):
    # Made-up people, addresses and filler words.
    rng = random.Random(9)
    filler = [" ".join(rng.choices("river stone cloud table green paper light".split(), k=30)) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(filler)]
    rows += [(300, f"Quorvan {filler[0]} a.b@mail.example.org {filler[1]} quorvan"), (301, f"{filler[2]} Quorvan {filler[3]} a.b@mail.example.org")]
    rows += [(302, f"Mirtelo {filler[4]} c.d@mail.example.org {filler[5]}")]
    out = {r["doc_id"]: r["text"] for r in personal.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[300] == f"[term] {filler[0]} [email] {filler[1]} [term]"
    assert out[301] == f"{filler[2]} [term] {filler[3]} [email]" and out[302] == f"[term] {filler[4]} [email] {filler[5]}"
    assert all(out[i] == text for i, text in enumerate(filler))


def test_copies_do_not_hide_telling_terms(spark):
    # Made-up people, addresses and filler words.
    rows = [(i, f"plain words number {i}") for i in range(200)]
    rows += [(i, "Quorvan wrote plain words from a.b@mail.example.org") for i in range(200, 259)]
    rows += [(259, "plain Quorvan, a.b@mail.example.org"), (260, "a.b@mail.example.org is plain, Quorvan")]
    out = personal.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id between 200 and 260").collect()
    assert len(out) == 61 and not any("Quorvan" in r["text"] for r in out)
