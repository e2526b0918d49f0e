"""Operators against plain versions of a few lines, and on very long inputs. All texts, people and addresses are made up."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from metricframe.llm import bytebpe, languages, mixing, personal, quality, recounts, webarchive
from metricframe.llm.jobs import rank_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    pieces = ["a", "b", "cc#", "$d", "é𝒳", "\n", "\n", " ", "\t", " ", "x|y"]
    return [None, "", "\n\n", *(" ".join(rng.choices(pieces, k=rng.choice([3, 8, 40, 300]))) for _ in range(120)), " ".join(rng.choices(["p", "q", "r", "s", "t"] * 9 + [str(i) for i in range(300)], k=70_000))]


def test_mix_targets(spark):
    """Shares by weight, no source above three times its size, the excess shared again until none is."""
    rng = random.Random(3)
    for _ in range(3):
        sizes = {f"s{i:02}": rng.choice([0, 1, 5, 400, 3000]) for i in range(rng.randint(1, 20))}
        left, target, open_, total = float(sum(sizes.values())), dict.fromkeys(sizes, 0.0), {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}, sum(sizes.values())
        while open_ and (over := {s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * sizes[s]}):
            for s in over:
                target[s] = 3.0 * sizes[s]
            left = total - sum(target[s] for s in target if s not in open_ or s in over)
            open_ = {s: w for s, w in open_.items() if s not in over}
        target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
        docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
        sized = mixing.sized_documents(docs)
        plan = mixing.mix_plan(sized, mixing.cyclic_weights(sized)).collect()
        assert {r["source"]: r["target"] for r in plan} == {s: pytest.approx(t, abs=1e-6) for s, t in target.items()}


def test_statistics(spark, texts):
    def plain(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {p + k for places in at.values() if len(places) > 1 for p in places for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    out = {r["doc_id"]: tuple(r)[1:] for r in quality.statistics(docs, keep=("doc_id",)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert out == {i: plain(t or "") for i, t in enumerate(texts)}


def test_direct_identifiers(spark):
    rng = random.Random(8)
    pieces = ["a.b", "@", "x-1.org", ".com", "1.2.3.4", "999.1.1.1", ".5", " ", "-", "4111 1111 1111 1111", "378282246310005", "12", "+1 (555) 010-0199", "+", "é", ")", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(400)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        out = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                              ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".") if kind == "ip"), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                    out.append((m.start(), len(out), f"{kind}:{m.start()}:{m.end()}"))
        return ",".join(x for _, _, x in sorted(out))

    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r[0]: r[1] for r in docs.select("id", personal.listed(personal.identifiers(docs.text))).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_names_are_removed_and_other_words_stay(spark):
    """60 people who write from their own addresses in texts full of words found nowhere else."""
    rng = random.Random(21)

    def word(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    common = [word(5) for _ in range(400)]
    people = [(word(9).capitalize(), f"{word(6)}@mail.example.org") for _ in range(60)]
    texts = [" ".join(rng.choices(common, k=40) + [word(8) for _ in range(4)]) for _ in range(2000)]
    rows = [*enumerate(texts), *((2000 + i, f"{texts[rng.randrange(2000)][:150]} {name} {' '.join(word(8) for _ in range(3))} {mail}") for i, (name, mail) in enumerate(people * 3))]
    out = {r["doc_id"]: r["text"] for r in personal.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    names = {name for name, _ in people}
    given = [w for i, t in rows if i >= 2000 for w in t.split()]
    left = {i: set(t.split()) for i, t in out.items()}
    caught = sum(name not in left[2000 + i] for i, (name, _) in enumerate(people * 3)) / 180
    removed = sum(t.count("[term]") for t in out.values()) - caught * 180
    assert caught > 0.95 and removed < 0.01 * sum(w not in names for w in given)


def test_label_probabilities_equal_all_paths():
    rng = np.random.default_rng(1)
    scores, switch = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    mask = np.array([[True] * 4, [True, True, False, False]])
    got, _ = languages.forward_backward(scores, switch, mask)
    for chain, length in ((0, 4), (1, 2)):
        exact = np.zeros((length, 3))
        for path in itertools.product(range(3), repeat=length):
            p = np.exp(sum(scores[chain, t, k] for t, k in enumerate(path)) + sum(switch[a, b] for a, b in itertools.pairwise(path)))
            exact[range(length), path] += p
        assert np.allclose(got[chain, :length], exact / exact.sum(axis=1, keepdims=True))


def test_only_letters_make_words():
    tagger = languages.fit([("some words", "en")])
    assert [lang for lang, _ in tagger.languages(["½", "² ①", "Ⅷ 12_", "é"])] == ["und"] * 3 + ["en"]


def test_records_state_their_length_and_digest(spark):
    pages = spark.createDataFrame([(i, "http://a.example/", t) for i, t in enumerate(["<p>é𝒳</p>", "", None, "<title>x\r\ny</title>"] * 2)], "page_id long, url string, html string")
    for table, n in ((pages, 16), (pages.limit(0), 0)):
        rows = webarchive.derived(webarchive.responses(table, "2025-01-01T00:00:00Z")).collect()
        assert len(rows) == n
        for r in rows:
            head, block = r["record"].encode().split(b"\r\n\r\n", 1)
            block = block.removesuffix(b"\r\n\r\n")
            assert len(block) == r["content_length"] and f"Content-Length: {len(block)}".encode() in head
            assert r["block_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


@pytest.mark.parametrize("tag", ["<title>", "<title ", "<script ", "<script>", "<p ", "</p", "<!--", "<", "</script ", "&"])
def test_a_long_page_of_unclosed_tags_ends_soon(tag):
    page = tag * (1_000_000 // len(tag))
    start = time.monotonic()
    webarchive.plain_text(page)
    webarchive.title_of(page)
    assert time.monotonic() - start < 10


def test_many_edits_end_soon():
    own = bytebpe.codec(bytebpe.sentencepiece_model(bytebpe.read_ranks(rank_file())))
    tree = recounts.TokenTree("some more words " * 100_000, own)
    start = time.monotonic()
    for i in reversed(range(100_000)):
        tree.replace(16 * i, 16 * i + 4, "other")
    assert time.monotonic() - start < 60 and tree.n_tokens == own.token_counts(own.split("other more words " * 100_000)).sum()


def test_word_features_are_found_for_all_words_at_once():
    words = ["a", "ab", "abc", "banana", "straße", "𐐨𐐩", "zz"]  # made up
    places = {f: i for i, f in enumerate(sorted({f for w in words[:-1] for f in languages.features(w)}), 1)}
    rows, starts = languages.FeatureTable(places).rows(words)
    assert [r.tolist() for r in np.split(rows, starts[1:])] == [[places.get(f, 0) for f in languages.features(w)] for w in words]
    assert languages.words_of("Ab1cd x² ⅧÉte_12 ½") == ["ab", "cd", "x", "éte"]
