"""Token counts that follow edits: only text near an edit is encoded again.

The pre-tokens of a text are dealt into leaves; a segment tree above them keeps the characters and
tokens of every subtree. An edit replaces the leaves it touches, with as much text around them as can
change how the text splits, and adds the difference to the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from metricframe.llm.bytebpe import Codec, codec, sentencepiece_model
from metricframe.llm.common import sliced, with_column

#: Pre-tokens in a leaf.
LEAF = 64
#: Characters after a pre-token that can decide where it ends (contractions look two ahead).
AHEAD = 3


class TokenTree:
    """The segment tree of one text. ``chars`` and ``tokens`` are heaps: node i has children 2i and 2i + 1.

    Each leaf keeps its own part of the text, so an edit costs no more in a long text than in a short one.
    """

    def __init__(self, text: str, own: Codec):
        self.codec, self.encoded = own, len(text)
        found = own.split(text)
        counts = own.token_counts(found)
        starts = range(0, len(found), LEAF)
        self.leaves = 1 << max(0, (max(len(starts), 1) - 1).bit_length())
        self.parts = ["".join(found[i:i + LEAF]) for i in starts] + [""] * (self.leaves - len(starts))
        self.chars, self.tokens = np.zeros(2 * self.leaves, np.int64), np.zeros(2 * self.leaves, np.int64)
        if found:
            self.chars[self.leaves:] = [len(p) for p in self.parts]
            self.tokens[self.leaves:self.leaves + len(starts)] = np.add.reduceat(counts, starts)
        for heap in (self.chars, self.tokens):
            level = self.leaves
            while level > 1:
                heap[level // 2:level] = heap[level:2 * level:2] + heap[level + 1:2 * level:2]
                level //= 2
        self.chars, self.tokens = self.chars.tolist(), self.tokens.tolist()  # single entries are read faster

    @property
    def text(self) -> str:
        return "".join(self.parts)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's start; the last leaf with text for the end."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, part: str, tokens: int) -> None:
        more = len(part) - self.chars[leaf], tokens - self.tokens[leaf]
        self.parts[leaf - self.leaves] = part
        while leaf and any(more):
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new`` and bring the sums up to date."""
        first, at = self._leaf_at(max(0, start - AHEAD))
        if at and start - AHEAD <= at:  # the split inside the leaf before may look at the edit
            first, at = self._leaf_at(at - 1)
        last, last_at = self._leaf_at(max(start, end - 1))
        stop = last_at + self.chars[last]
        # Old boundaries hold again after the edit once a new pre-token ends on one.
        while True:
            old = "".join(self.parts[first - self.leaves:last - self.leaves + 1])
            own = old[:start - at] + new + old[end - at:]
            after, beyond = "", stop
            while len(after) < AHEAD and beyond < self.chars[1]:
                leaf, _ = self._leaf_at(beyond)
                after += self.parts[leaf - self.leaves]
                beyond += self.chars[leaf]
            found = self.codec.split(own + after[:AHEAD])
            upto, n = 0, 0
            for n, p in enumerate(found, 1):
                upto += len(p)
                if upto >= len(own):
                    break
            if upto == len(own) or beyond == stop:
                break
            last, last_at = self._leaf_at(stop)
            stop = last_at + self.chars[last]
        found = found[:n]
        self.encoded += upto
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._set(leaf, "", 0)
        self._set(first, own, int(self.codec.token_counts(found).sum()) if found else 0)


def recounted(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """``docs`` without text and edits, with the token counts before and after the edits.

    ``edits`` is an array of structs (start, end, new) in code points of the given text, in order and
    apart from each other; null or none leaves the count as it is. ``n_reencoded`` is the number of
    characters that had to be encoded again. Null text counts as empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))
    results = ("n_tokens", "n_tokens_edited", "n_reencoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for part in sliced(batches, text_col):
            rows = []
            for text, edits in zip(part.column(text_col).to_pylist(), part.column(edits_col).to_pylist(), strict=True):
                if not edits:
                    count = int(own.token_counts(own.split(text or "")).sum())
                    rows.append((count, count, 0))
                    continue
                tree = TokenTree(text or "", own)
                before, encoded = tree.n_tokens, tree.encoded
                for e in reversed(edits):  # from the end, so that earlier positions stay valid
                    tree.replace(e["start"], e["end"], e["new"])
                rows.append((before, tree.n_tokens, tree.encoded - encoded))
            part = part.select([n for n in part.schema.names if n not in (text_col, edits_col)])
            for name, values in zip(results, zip(*rows, strict=True), strict=True):
                part = with_column(part, name, pa.array(values, pa.int64()))
            yield part

    kept = [f for f in docs.schema.fields if f.name not in (text_col, edits_col, *results)]
    return docs.mapInArrow(run, StructType([*kept, *(StructField(n, LongType()) for n in results)]))
