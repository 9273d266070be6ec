"""Byte-level byte-pair encoding and decoding of whole documents.

The vocabulary is a rank file: one base64 token and its rank (its id) in each line.  Each byte stands for one printable
character, so every token becomes a piece of text.  These pieces, scored by negative rank, are serialised as a
SentencePiece model whose normaliser changes nothing.  That library then merges the best-ranked neighbours first, as the ranks ask
for.  A text is first split by a pattern, and no token crosses a split.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import encode, grouped

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and other signs, each with one space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Splits that a worker remembers from one batch to the next.
REMEMBERED = 400_000
#: Texts up to this length are split all at once, longer ones bit by bit.
SPLIT_AT_ONCE = 1 << 20
BATCH_BYTES = 4 << 20

#: The character that stands for each byte: its own where that is printable and no space, else one from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


def as_text(raw: bytes) -> str:
    return raw.decode("latin-1").translate(CHARACTERS)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def _field(number: int, value: int | bytes | float) -> bytes:
    """One field of a protocol buffer: an integer, a 32-bit float, or bytes with their length."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def serialized_model(tokens: Iterable[bytes]) -> bytes:
    """A SentencePiece model with these tokens as pieces 0, 1, ..., the best first, and one for the unknown after them."""
    pieces = [_field(1, as_text(t).encode()) + _field(2, float(-i)) + _field(3, 1) for i, t in enumerate(tokens)]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2)  # byte pairs
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))  # no space added, removed or replaced
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, normalizer)


class BytePairs(dict):
    """Encodes and decodes; as a dictionary it holds the packed ids of the splits met so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.pattern = ranks, pattern
        self.split = regex.compile(pattern)
        ordered = sorted(ranks, key=ranks.get)
        self.ids = np.array([ranks[t] for t in ordered], np.int32)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(ordered))
        known = dict(zip(self.ids.tolist(), ordered))
        self.tokens = pa.array([known.get(i, b"") for i in range(int(self.ids.max(initial=-1)) + 1)], pa.large_binary())

    def __reduce__(self):
        return BytePairs, (self.ranks, self.pattern)

    def learn(self, parts: set[str]) -> None:
        """Encode some splits, all at once."""
        new = list(parts.difference(self))
        raw = [p.encode("utf-8", "replace") for p in new]
        text, ends = as_text(b"".join(raw)), np.cumsum([len(r) for r in raw]).tolist()
        for part, whole, ids in zip(new, map(self.ranks.get, raw), self.model.encode([text[a:b] for a, b in zip([0, *ends], ends)], num_threads=1), strict=True):
            # A split that is a token stays one, even if no merges lead to it.
            self[part] = (self.ids[ids] if whole is None else np.array([whole], np.int32)).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        found = []
        for text in texts:
            if len(text) <= SPLIT_AT_ONCE:
                found.append([self.split.findall(text)])
            else:
                found.append(batched((m[0] for m in self.split.finditer(text)), SPLIT_AT_ONCE // 8))
        if sum(map(len, texts)) <= BATCH_BYTES:
            found = [list(parts) for parts in found]
            self.learn(set().union(*(p for parts in found for p in parts)))
        return [np.frombuffer(b"".join(self._packed(p) for p in parts), np.int32) for parts in found]

    def _packed(self, parts: Sequence[str]) -> bytes:
        try:
            return b"".join(map(self.__getitem__, parts))
        except KeyError:
            self.learn(set(parts))
            return b"".join(map(self.__getitem__, parts))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of many documents, whose ids stand one after the other."""
        written = self.tokens.take(pa.array(ids, pa.int32()))
        edges = np.frombuffer(written.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(edges[bounds]), written.buffers()[2]]).cast(pa.binary())


def encode_bytes(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """doc_id, n_tokens, ids and decoded (the bytes that the ids stand for) of every document.

    ``ranks`` is the path of the rank file, by default ``byte_bpe_multi_50k.tiktoken`` in the folder named by TOKENIZER_DIR; it is
    read once, where the job starts.  There are no special tokens: their names in a text are ordinary text.
    A null or empty text has no tokens.  Repeated rows are encoded alike, other columns are ignored.
    """
    pairs = BytePairs(read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)), pattern)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in grouped(encode(texts), BATCH_BYTES):
                parts = own.encode([t or "" for t in texts[first:last]])
                bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
                ids = np.concatenate(parts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, last - first), "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), "decoded": own.decode(ids, bounds),
                })

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all documents and of what they decode to."""
    found = encode_bytes(read_table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
