"""Whole license texts, changed ones and related ones."""

from __future__ import annotations

import random

import pytest

from metricframe.llm import licenses

SPLIT = {name: [w.lower() for w in licenses._WORDS.findall(text)] for name, text in licenses.NOTICES.items()}
TEMPLATES = licenses.Templates(SPLIT, licenses.COVERAGE)


def found(text):
    return [(name, share) for name, share, _, _ in licenses.notices_in(f"Some words before. {text}\nOther words after it.", TEMPLATES)]


@pytest.mark.parametrize("name", licenses.NOTICES)
def test_every_notice_is_found_as_itself(name):
    assert found(licenses.NOTICES[name]) == [(name, 1.0)]


def test_changes_lower_the_coverage():
    mit = licenses.NOTICES["MIT text"]
    [(name, share)] = found(mit[:mit.index("THE SOFTWARE IS")])
    assert name == "MIT text" and 0.4 < share < 0.8
    [(name, share)] = found(mit.replace("The above", "The Software must not be used for any commercial purpose. The above"))
    assert name == "MIT text" and 0.9 < share < 1


@pytest.mark.parametrize("name", [n for n, words in SPLIT.items() if len(words) > 100])
def test_parts_are_found(name):
    words = licenses.NOTICES[name].split()
    for part in (words[40:], words[:-40], words[len(words) // 4:-len(words) // 4]):
        [(found_name, share)] = found(" ".join(part))
        assert found_name == name and len(part) / len(words) == pytest.approx(share, abs=0.05)


def test_alignment_never_beats_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (rng.choices("abcdefgh", k=rng.randrange(12)) for _ in range(2))
        pairs = licenses.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(pairs) <= table[-1][-1]
