"""Document operators against brute-force versions, round trips and held-out texts on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from metricframe.llm import bytebpe, fingerprints, jaccard, languages, licenses, mixing, personal, quality, recounts, webarchive
from metricframe.llm.jobs import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, key string, n string, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, blank, tied, repeated and long texts, with columns that clash with inner names."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "one two", "one two", "a b c d", "mail me@x.org now", "é𝒳 ß", "1" * 5000, "x " * 20_000]
    texts += [" ".join(rng.choices("red blue green pink grey teal".split(), k=60)) for _ in range(30)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s", "t", None]), "k", "n", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bytebpe.read_ranks(rank_file())


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["a", "b", "b", "b", None])) for i in range(4000)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    out = mixing.taken_words(sized, mixing.mix_plan(sized, mixing.cyclic_weights(sized))).toPandas()
    assert (out.taken <= 3 * out["size"]).all()
    by = out.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((by.target - by.taken).abs() < 10).all()
    assert by.target.sum() == pytest.approx(out["size"].sum())


def test_mix_of_odd_and_empty_tables(odd):
    for docs in (odd, odd.limit(0)):
        sized = mixing.sized_documents(docs)
        plan = mixing.mix_plan(sized, mixing.cyclic_weights(sized))
        assert mixing.taken_words(sized, plan).count() == docs.count()
        assert mixing.mixed(docs, plan).columns == docs.columns


def test_fingerprints_tell_edits_from_other_texts():
    text = "\n".join(f"line {i} has its own words {i * 7}" for i in range(90))
    edited = text.replace("line 50", "row 50")
    a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert a != b and a == fingerprints.fingerprint(str(text)) and 0.9 < fingerprints.likeness(a, b) < 1
    assert fingerprints.differing_paragraphs(a, b) == ([50], [50])
    assert fingerprints.likeness(fingerprints.fingerprint(""), a) == 0 and fingerprints.likeness("x", "x") == 1


def _groups(rows, size, percent):
    """Component ids by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORDS.findall(text or "")]
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    base, rows = [f"w{i}" for i in range(150)], [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " ")]
    for i in range(5, 120):  # near copies with more or fewer changes, some shared between copies
        words = list(base if i % 3 else reversed(base))
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(150)] = rng.choice(["x", "y", f"own{i}"])
        rows.append((i, " ".join(words)))
    out = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == _groups(rows, size, percent)


def test_similar_groups_of_odd_and_empty_tables(odd):
    assert jaccard.similar_groups(odd, size=3, percent=90).count() == odd.count()
    assert jaccard.similar_groups(odd.limit(0), size=3, percent=90).count() == 0


def test_licenses_are_found_where_they_stand(spark):
    notice = licenses.NOTICES["Apache-2.0 line"]
    docs = spark.createDataFrame([(1, f"some text.\n{notice}"), (2, "plain text about a license"), (3, None)], "doc_id long, text string")
    [row] = licenses.license_notices(docs).collect()
    assert (row["doc_id"], row["license"], row["start"], row["coverage"]) == (1, "Apache-2.0 line", 11, 1.0)
    marked = spark.createDataFrame([(1, "_Alpha beta_")], "doc_id long, text string")
    assert licenses.license_notices(marked, {"short": "alpha beta"}).count() == 1
    assert licenses.aligned(list("abcxd"), list("abycd")) == [(0, 0), (1, 1), (2, 3), (4, 4)]


def test_counts_follow_edits(ranks):
    own = bytebpe.Codec(bytebpe.sentencepiece_model(ranks))
    rng = random.Random(2)
    for _ in range(200):
        tree = recounts.TokenTree("".join(rng.choices(["the ", "don't ", "  ", "\n", "'", "12 ", "é"], k=rng.choice([0, 3, 400]))), own)
        for _ in range(3):
            start = rng.randint(0, len(tree.text))
            tree.replace(start, min(len(tree.text), start + rng.choice([0, 2, 90])), rng.choice(["", "'ll", " new words "]))
            assert tree.n_tokens == len(own.encode(tree.text)) // 4


def test_derived_records_refer_to_their_response(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<title>T</title><p>a&amp;b<script>x</script></p>"), (2, None, None)],
                                  "page_id long, url string, html string")
    rows = webarchive.derived(webarchive.responses(pages, "2025-01-01T00:00:00Z")).orderBy("page_id", "warc_type").collect()
    assert [r["warc_type"] for r in rows] == ["conversion", "metadata"] * 2
    assert rows[0]["refers_to"] == rows[1]["refers_to"] != rows[2]["refers_to"]
    assert rows[0]["record"].endswith("\r\n\r\nT\na&b\r\n\r\n") and rows[0]["record_id"] in rows[1]["record"]


def test_ids_equal_the_reference_tokenizer(odd, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for encoded in (bytebpe.decode(bytebpe.encode(odd, ranks), ranks), bytebpe.encode(odd, ranks, bytes_col="decoded")):
        for row in encoded.collect():
            text = row["text"] or ""
            assert row["ids"] == reference.encode_ordinary(text) and bytes(row["decoded"]).decode() == text


def test_ascii_texts_split_alike(ranks):
    own, rng = bytebpe.Codec(bytebpe.sentencepiece_model(ranks)), random.Random(8)
    for _ in range(2000):
        text = "".join(rng.choices([*map(chr, range(128)), " ", "\n", "'ll", "'s "], k=40))
        assert own.split(text) == regex.findall(bytebpe.PATTERN, text)


def test_quality_rejects_odd_ones_out(spark, odd):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(80)), "en", "s") for i in range(400)]
    rows += [(400 + i, " ".join(f"{rng.randrange(10**6)}###$$$%%%" for _ in range(80)), "en", "s") for i in range(20)]
    stats = quality.statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), keep=("doc_id",))
    kept = {r["doc_id"] for r in quality.judged(stats, quality.fit(stats)).filter("kept").collect()}
    assert not kept & set(range(400, 420)) and len(kept) > 395
    for docs in (odd, odd.limit(0)):
        assert quality.passing(docs).columns == docs.columns


def test_personal_data_and_telling_terms(spark, odd):
    # Made-up people and addresses.
    rows = [(i, f"the note {chr(97 + i) * 4} of Zorbly from q.z@mail.example.org about topic {chr(98 + i) * 5} the end") for i in range(6)]
    rows += [(i, f"the note of {chr(97 + i % 26) * 6} from x{i}@mail.example.org about topic the end, +1 (555) 555-0123") for i in range(6, 90)]
    out = {r["doc_id"]: r["text"] for r in personal.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(out) == 90 and "Zorbly" not in "".join(out.values()) and "@" not in "".join(out.values())
    assert "from [email] about topic the end, [phone]" in out[9]
    assert personal.sanitised(odd).count() == odd.count() and personal.sanitised(odd.limit(0)).count() == 0


def test_languages_on_held_out_and_switched_text(spark, odd):
    vocabulary = {"aa": "banana cabana tarama panama lanata".split(), "oo": "kobolo romoto dolomo sonoro voroko".split()}
    rng = random.Random(6)
    texts = [(" ".join(rng.choices(w, k=20)), lang) for lang, w in vocabulary.items() for _ in range(40)]
    tagger = languages.fit(texts, steps=40)
    assert [x for x, _ in tagger.languages(["cabana panama", "dolomo voroko", "", "12"])] == ["aa", "oo", "und", "und"]
    marginals, _ = tagger.word_probabilities(["banana tarama panama kobolo romoto dolomo"])
    assert marginals.argmax(axis=1).tolist() == [0, 0, 0, 1, 1, 1]
    out = languages.with_language(odd.select("doc_id", "text"), tagger)
    assert out.filter(F.col("lang_pred") == "und").count() >= 4
    assert languages.with_language(odd, languages.fit([])).filter("lang_pred <> 'und'").count() == 0
