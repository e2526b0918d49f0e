"""License scans by patience alignment.

A notice is aligned with a stretch of a document by anchors, the words that occur exactly once on both
sides: the longest increasing run of anchors is kept, and the gaps between them are aligned the same
way. Any part of a notice can be found: sequences of two or three words that it shares with a document
show where to look, and from there the whole notice is aligned. The aligned share of all words
of the notice and the stretch is the coverage, so both missing and added words lower it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from metricframe.llm.common import sliced

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
               "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
               "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
               "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
#: Notices as projects put them in files, and whole license texts.
NOTICES = {
    "Apache-2.0 line": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                         "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                         'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
                         "the specific language governing permissions and limitations under the License.",
    "MIT line": "Released under the MIT License.",
    "GPL-3.0 line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": _GNU_HEADER.format("General Public License", "3"),
    "LGPL header": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL header": _GNU_HEADER.format("Affero General Public License", "3"),
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0 line": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 line": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 short": "Licensed under CC BY-NC 4.0.",
    "CC0 line": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    **{f"{file.stem} text": file.read_text("utf-8") for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))},
}
#: Share of a notice's words that must be aligned in a stretch; of a longer notice, this share of LEAST words.
LEAST, COVERAGE = 30, 0.8

_WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising on both sides, by recursive patience alignment."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        once = {w for w, n in Counter(b[j:j_end]).items() if n == 1}
        once &= {w for w, n in Counter(a[i:i_end]).items() if n == 1}
        at = {b[y]: y for y in range(j, j_end) if b[y] in once}
        anchors = longest_rising([(x, at[a[x]]) for x in range(i, i_end) if a[x] in once])
        for x, y in [*anchors, (i_end, j_end)] if anchors else []:
            todo.append((i, x, j, y))
            i, j = x, y
            if x < i_end:
                pairs.append((x, y))
                i, j = x + 1, y + 1
    return sorted(pairs)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second parts rise (patience sorting)."""
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        back.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [y]
        last[pile:pile + 1] = [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


class Templates:
    """Notices split into words, with the places of their short sequences."""

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        self.notices = {name: words for name, words in notices.items() if words}
        self.need, self.common, self.places = {}, {}, {2: {}, 3: {}}
        for name, words in self.notices.items():
            least = min(len(words), LEAST)
            self.need[name] = need = ceil(coverage * least - 1e-9)
            missing = least - need
            # Missing words cut a notice into pieces; at least one has this many words, and all have so many sequences.
            size = min(3, ceil(need / (missing + 1)), len(words))
            self.common[name] = max(1, need - (size - 1) * (missing + 1))
            for i, key in enumerate(_sequences(words, size)):
                self.places.setdefault(size, {}).setdefault(key, {}).setdefault(name, []).append(i)

    def hits(self, words: list[str]) -> dict[str, list[tuple[int, list[int]]]]:
        """For each notice the places in a document of sequences that it has, with their places in the notice."""
        out: dict[str, list[tuple[int, list[int]]]] = {}
        for size, places in self.places.items():
            for i, key in enumerate(_sequences(words, size)):
                if key in places:
                    for name, at in places[key].items():
                        out.setdefault(name, []).append((i, at))
        return out


def _sequences(words: list[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[k:] for k in range(size)), strict=False)


def _best_run(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The neighbouring pairs whose words outweigh the unaligned ones between them by most."""
    best, top, start, score = (0, 0), 0, 0, 0
    for k, (x, _) in enumerate(pairs):
        on = score + 2 - (x - pairs[k - 1][0]) if k else 0
        start, score = (start, on) if on > 1 else (k, 1)
        if score > top:
            best, top = (start, k + 1), score
    return pairs[slice(*best)]


def notices_in(text: str, templates: Templates) -> list[tuple[str, float, int, int]]:
    """(name, coverage, start, end) of each stretch of ``text`` that aligns with a notice or a part of it.

    A stretch is tried where a notice's sequences crowd. Of notices that overlap in the text, the one that explains most of
    its stretch stays.
    """
    words = [w.lower() for w in _WORDS.findall(text)]
    found = []
    for name, hits in templates.hits(words).items():
        notice, need, common = templates.notices[name], templates.need[name], templates.common[name]
        span = min(len(notice), LEAST) * 3 // 2 + 2
        k = 0
        while k + common <= len(hits):
            at = hits[k][0]
            if hits[k + common - 1][0] >= at + span:
                k += 1
                continue
            first = max(0, at - max(hits[k][1]) * 3 // 2 - 2)
            last = at + (len(notice) - min(hits[k][1])) * 3 // 2 + 2
            pairs = _best_run([(first + x, y) for x, y in aligned(words[first:last], notice)])
            if len(pairs) < need or pairs[-1][0] < at:  # nothing that begins near here, as the whole notice had room
                k = max(k + 1, bisect_left(hits, at + span // 2, key=itemgetter(0)))
                continue
            # Once more where the notice should begin and end, as words around it can mislead the alignment.
            first = max(0, pairs[0][0] - pairs[0][1])
            again = aligned(words[first:pairs[-1][0] + len(notice) - pairs[-1][1]], notice)
            pairs = max(pairs, _best_run([(first + x, y) for x, y in again]), key=len)
            start, end = pairs[0][0], pairs[-1][0]
            added = end + 1 - start - len(pairs)
            found.append((len(pairs) - added, name, len(pairs) / (len(notice) + added), start, end))
            k = max(k + 1, bisect_left(hits, end + 1, key=itemgetter(0)))
    kept: list[tuple[str, float, int, int]] = []
    for _, name, share, start, end in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
        if all(end < s or start > e for _, _, s, e in kept):
            kept.append((name, share, start, end))
    spots = [m.span() for m in _WORDS.finditer(text)] if kept else []
    return [(name, share, spots[start][0], spots[end][1]) for name, share, start, end in sorted(kept, key=itemgetter(2))]


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = COVERAGE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per notice found: id, license, coverage (0 to 1), start and end (code points, end exclusive).

    A notice may lack its beginning, its end or parts in between. Null, empty and clean texts give no rows, and so does an
    empty table; repeated rows give theirs each time.
    """
    templates = Templates({name: [w.lower() for w in _WORDS.findall(text)] for name, text in notices.items()}, coverage)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("license", StringType()),
                         StructField("coverage", DoubleType()), StructField("start", LongType()), StructField("end", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, text_col):
            rows = [(i, hit) for i, text in enumerate(part.column(text_col).to_pylist()) if text for hit in notices_in(text, templates)]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*(h for _, h in rows), strict=True), (pa.string(), pa.float64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(id_col).take(pa.array([i for i, _ in rows])), *columns], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
