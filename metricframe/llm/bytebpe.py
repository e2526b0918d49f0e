"""Byte-level BPE through a SentencePiece model that is written straight from the vocabulary.

A byte-level vocabulary lists byte strings by merge rank. Each byte is mapped to one printable
character, so every entry becomes a piece of text whose score is its negative rank; with an identity
normaliser, SentencePiece's merge order is then the vocabulary's. Decoding maps characters back.
"""

from __future__ import annotations

import base64
import itertools
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from metricframe.llm.common import sliced, with_column
from metricframe.session import use_small_batches

#: How the public 50k vocabularies split text before merging. White space is the Unicode property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts in ASCII, which the standard library's expressions split faster.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"

#: Distinct pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` file: base64 of the bytes, a space, the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """A printable character for each byte: visible Latin-1 characters stay, others start at 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = itertools.count(256)
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text or message, integer, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks; the next id is unknown.

    Ranks must be 0, 1, .. without gaps and include every single byte.
    """
    chars = byte_characters()
    pieces = []
    for rank, token in enumerate(sorted(ranks, key=ranks.get)):
        if ranks[token] != rank:
            raise ValueError(f"rank {rank} is missing")
        pieces.append(_field(1, _field(1, "".join(map(chars.__getitem__, token)).encode()) + _field(2, -float(rank))))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # Trainer: BPE, vocabulary size, unknown id, no sentence or padding ids (-1 as a 64-bit integer).
    none = (1 << 64) - 1
    trainer = _field(3, 2) + _field(4, len(ranks) + 1) + _field(40, len(ranks)) + b"".join(_field(n, none) for n in (41, 42, 43))
    identity = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, identity)


class Codec:
    """Encodes and decodes single texts; remembers the ids of recent pre-tokens."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        chars = byte_characters()
        byte_of = {c: b for b, c in enumerate(chars)}
        self.to_chars = dict(enumerate(chars))
        words = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size() - 1)]
        self.tokens = [bytes(map(byte_of.__getitem__, w)) for w in words]
        self.whole = {w: struct.pack("=i", i) for i, w in enumerate(words)}
        self.known: dict[str, bytes] = {}
        self._split, self._split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        return self._split_ascii(text) if text.isascii() else self._split(text)

    def _learn(self, pre_tokens: list[str]) -> None:
        """Remember the ids of new pre-tokens, packed as 32-bit integers."""
        mapped = [p.encode().decode("latin-1").translate(self.to_chars) for p in pre_tokens]
        for p, m, ids in zip(pre_tokens, mapped, self.pieces.encode(mapped, num_threads=1), strict=True):
            self.known[p] = self.whole.get(m) or array("i", ids).tobytes()

    def _packed(self, pre_tokens: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := {p for p in pre_tokens if p not in self.known}:
            self._learn(list(new))
        return map(self.known.__getitem__, pre_tokens)

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as 32-bit integers."""
        return b"".join(self._packed(self.split(text)))

    def token_counts(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of ids of each pre-token."""
        return np.fromiter(map(len, self._packed(pre_tokens)), np.int64) // 4

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The worker's codec for a model, built once per process."""
    return Codec(model)


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids", bytes_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of the whole text as the last column (null text: no ids).

    With ``bytes_col``, the ids are also decoded again, into a column after them; to check a round
    trip, this saves sending all ids to Python a second time. Columns that already have one of these
    names are replaced.
    """
    model = use_small_batches(docs.sparkSession).sparkContext.broadcast(sentencepiece_model(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for part in sliced(batches, text_col):
            ids = [own.encode(t or "") for t in part.column(text_col).to_pylist()]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            part = with_column(part, ids_col, pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32)))
            if bytes_col:
                part = with_column(part, bytes_col, pa.array([own.decode(np.frombuffer(i, np.int32).tolist()) for i in ids], pa.binary()))
            yield part

    added = [StructField(ids_col, ArrayType(IntegerType())), *([StructField(bytes_col, BinaryType())] if bytes_col else [])]
    return docs.mapInArrow(run, StructType([*(f for f in docs.schema.fields if f.name not in (ids_col, bytes_col)), *added]))


def decode(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for as the last column (null ids: no bytes)."""
    model = df.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [own.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column(ids_col)]
                yield with_column(part, bytes_col, pa.array(texts, pa.binary()))

    kept = [f for f in df.schema.fields if f.name != bytes_col]
    return df.mapInArrow(run, StructType([*kept, StructField(bytes_col, BinaryType())]))
