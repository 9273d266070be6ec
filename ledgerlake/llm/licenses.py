"""Find license and copyright notices in documents, exact and with small errors.

A notice with at most k errors, cut into k + 1 pieces, keeps one piece
unchanged (the pigeonhole rule).  So a plain substring search for the pieces
finds every place that can match, and only the text around such a place goes
to the ``regex`` library's search with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .tokens import encode

#: Phrases that count only word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that may hold errors: label, words, and the most single-character edits.
NOTICES = (
    ("gpl", "general public license", 2),
    ("reserved", "all rights reserved", 2),
    ("apache", "licensed under the apache license", 3),
    ("mit", "permission is hereby granted free of charge", 4),
    ("bsd", "redistribution and use in source and binary forms", 4),
    ("cc", "creative commons attribution", 3),
    ("mpl", "mozilla public license", 2),
    ("public-domain", "released into the public domain", 3),
)

#: Letters lower case; every ASCII character but letters and digits becomes a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32
    for c in range(256)
)


@cache
def _searches() -> list[tuple[str, int, list[tuple[bytes, int]], regex.Pattern]]:
    """Per notice: label, length, its pieces with their places, and the search with errors."""
    out = []
    for label, words, errors in NOTICES:
        cuts = [round(i * len(words) / (errors + 1)) for i in range(errors + 2)]
        pieces = [(words[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(f"(?<= )(?b:{regex.escape(words, special_only=True)}){{e<={errors}}}(?= )")
        out.append((label, len(words), errors, pieces, pattern))
    return out


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notices(text: bytes) -> list[tuple[str, int, int, int]]:
    """Label, start, end (bytes) and edits of every notice in a folded text, errors included."""
    found = set()
    for label, length, errors, pieces, pattern in _searches():
        spans: list[list[int]] = []
        near = sorted((at - offset - errors - 1, at - offset + length + errors + 1) for piece, offset in pieces for at in _places(text, piece))
        for start, end in near:
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([max(0, start), end])
        for start, end in spans:
            # Latin-1 keeps one character for each byte, so that spans are in bytes.
            for m in pattern.finditer(text[start:end].decode("latin-1"), overlapped=False):
                found.add((label, start + m.start(), start + m.end(), sum(m.fuzzy_counts)))
    return sorted(found, key=lambda m: (m[1], m[0], m[2]))


def scan(text: bytes) -> dict:
    """The notices of one UTF-8 text."""
    words = text.translate(_FOLD).split()
    folded = b" " + b" ".join(words) + b" "
    base = sorted((at, label) for phrase, label in PHRASES.items() for at in _places(folded, f" {phrase} ".encode()))
    near = find_notices(folded)
    exact = {label for _, label in base}
    likely = [1 - edits / (end - start) for _, start, end, edits in near]
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": folded.count(b" ", 0, base[0][0]) if base else None,
        "last_word": folded.count(b" ", 0, base[-1][0]) if base else None,
        "base_labels": ",".join(sorted(exact)),
        "labels": ",".join(sorted(exact | {m[0] for m in near})),
        "score": 1.0 if base else max(likely, default=0.0),
        "notices": [{"label": m[0], "word": folded.count(b" ", 0, m[1] - 1), "text": folded[m[1]: m[2]].decode("utf-8", "replace"), "edits": m[3]} for m in near],
    }


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label string, word long, text string, edits int>>"
)
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("text", pa.string()), ("edits", pa.int32())]))),
])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        rows = [{"doc_id": i, **scan(text)} for i, text in zip(ids, encode(batch.column("text").to_pylist()), strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def scan_notices(docs: DataFrame) -> DataFrame:
    """One row per document with the notices found in its whole text.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    describe the word-for-word phrases; ``labels`` and ``notices`` add those with errors.  ``score`` is 1 for a
    word-for-word phrase, else the best share of unchanged characters.  A null or empty text has no words and score 0; repeated rows are
    scanned alike; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan_batches, SCHEMA)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return scan_notices(read_table(spark, folder, "documents"))
