"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections of a text.

Leaves are pieces of at most six words that never cross a line end, so an edit disturbs the pieces of
its own paragraph (line) only. A section is a run of paragraphs; it ends after one whose last
piece has a digest divisible by four, a rule that looks at content alone, so that sections line up
again after an insertion. A fingerprint is text: the root's digest, then per section ``/``, the
section's digest, ``:`` and its leaves' short digests, with ``|`` between paragraphs. Equal roots mean equal
texts; where roots differ, only sections with other digests have to be looked into, and in these only
paragraphs with other leaves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricframe.llm.common import sliced, with_column

#: Up to six words (a longer run of characters counts as several) with the white space after them.
_PIECES = re.compile(r"(?:\S{1,60}[^\S\n]*){1,6}\n*|\s+").findall
#: Hex digits that a fingerprint keeps of a leaf's digest, and of a section's and the root's.
LEAF, NODE = 8, 16


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """The fingerprint of one text. Neighbouring rows often share texts, hence the small cache."""
    sections, paragraphs, leaves = [], [], []
    for piece in _PIECES(text):
        digest = blake2b(piece.encode(), digest_size=NODE // 2).digest()
        leaves.append(digest)
        if piece[-1] == "\n":
            paragraphs.append(leaves)
            leaves = []
            if not digest[0] & 3:
                sections.append(paragraphs)
                paragraphs = []
    if leaves:
        paragraphs.append(leaves)
    if paragraphs:
        sections.append(paragraphs)
    nodes = [_node([_node(p) for p in s]) for s in sections]
    root = blake2b(b"".join(nodes), digest_size=NODE).hexdigest()
    return "/".join([root, *(f"{n.hex()}:" + "|".join("".join(d[:LEAF // 2].hex() for d in p) for p in s) for n, s in zip(nodes, sections, strict=True))])


def _node(children: list[bytes]) -> bytes:
    return blake2b(b"".join(children), digest_size=NODE // 2).digest()


def _sections(mark: str) -> list[tuple[str, list[str]]]:
    """Digest and paragraphs (their leaves) of each section."""
    parts = (s.split(":") for s in mark.split("/")[1:])
    return [(node, rest.split("|")) for node, rest in parts]


def _leaves(mark: str) -> list[str]:
    return [p[i:i + LEAF] for _, paragraphs in _sections(mark) for p in paragraphs for i in range(0, len(p), LEAF)]


def differing_paragraphs(a: str, b: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs (lines) on either side that the other side lacks.

    Only branches that differ are followed: sections with other digests, and in these the paragraphs.
    """
    def lacking(own: list[tuple[str, list[str]]], other: list[tuple[str, list[str]]]) -> list[int]:
        nodes = {node for node, _ in other}
        theirs = {p for node, paragraphs in other for p in paragraphs}
        out, at = [], 0
        for node, paragraphs in own:
            if node not in nodes:
                out += [at + i for i, p in enumerate(paragraphs) if p not in theirs]
            at += len(paragraphs)
        return out

    one, two = _sections(a), _sections(b)
    return lacking(one, two), lacking(two, one)


def likeness(a: str, b: str) -> float:
    """Share of leaves in common (0 to 1); 1 if the roots are equal, as they are for two empty texts."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    one, two = _leaves(a), _leaves(b)
    return 2 * sum((Counter(one) & Counter(two)).values()) / (len(one) + len(two))


def fingerprinted(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` without its text columns (the keys of ``columns``), with their fingerprints under the values.

    Null counts as empty text. Other columns stay, except those with a fingerprint's name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, next(iter(columns))):
            rows = zip(*(part.column(c).to_pylist() for c in columns), strict=True)
            marks = zip(*([fingerprint(t or "") for t in row] for row in rows), strict=True)
            part = part.select([n for n in part.schema.names if n not in columns])
            for name, values in zip(columns.values(), marks, strict=True):
                part = with_column(part, name, pa.array(values, pa.string()))
            yield part

    kept = [f for f in df.schema.fields if f.name not in {*columns, *columns.values()}]
    return df.mapInArrow(run, StructType([*kept, *(StructField(c, StringType()) for c in columns.values())]))


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """:func:`likeness` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(i, j) for i, j in zip(x, y, strict=True)], dtype="float64")

    return compared(a, b)
