"""Remove long byte strings that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a
smaller ``doc_id``.  Such corpora repeat a lot, so the search works on phrases, as in prefix-free parsing:

1. A rolling hash triggers the cuts.  Every 50-byte window belongs to the
   smallest hash of 20 bytes inside it; the windows in a row with the same trigger make a phrase.
   Equal surroundings are cut equally, wherever they stand.
2. Equal phrases are one entry of a dictionary with their first document; in every other document the whole phrase is a repeat.
3. Different phrases with the same trigger may still share some windows, as at
   the ends of a copied passage.  The suffix order of those dictionary phrases, to a depth of 50 bytes, finds them exactly.
4. The answers go back to the documents, which cut the repeats out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import read_table
from .parcels import SCHEMA, opened, packed
from .suffixes import window_ranks
from .tables import free_name, numbered, written
from .tokens import encode, grouped, mix, powers, running_sum

WINDOW = 50
TRIGGER = 20
#: Bits of a trigger's hash.  The smallest hashes crowd together: at 32 bits most phrases of a few GB would share a trigger by chance, and travel to be compared.
TRIGGER_BITS = 48
#: Documents whose phrases a task holds at once.
BATCH = 1500

_PHRASES = pa.schema([("trigger", pa.uint64()), ("phrase", pa.uint64()), ("doc_id", pa.int64()), ("known", pa.bool_())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("phrase", pa.uint64()), ("offset", pa.int32())])
_TEXTS = pa.schema([("doc_id", pa.int64()), ("phrase", pa.uint64()), ("text", pa.binary())])
#: Offsets that stand for a whole repeated phrase, and for one to be compared window by window.
WHOLE, OPEN = -1, -2


def phrases(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """All phrases of some texts: number of the text, first and last window start in it, trigger, phrase hash."""
    found = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    for first, last in grouped(texts):
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        if len(data) < WINDOW:
            continue
        total, down = running_sum(data), powers(len(data))[1]
        low = (total[TRIGGER:] - total[:-TRIGGER]) * down[: len(data) - TRIGGER + 1]
        low = ((low ^ (low >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TRIGGER_BITS)
        width, size = WINDOW - TRIGGER + 1, 1
        while size < width:
            step = min(size, width - size)
            low = np.minimum(low[: len(low) - step], low[step:])
            size += step
        lengths = np.fromiter(map(len, texts[first:last]), np.int64, last - first)
        ends = np.cumsum(lengths)
        windows = np.maximum(lengths - WINDOW + 1, 0)
        owner = np.repeat(np.arange(last - first), windows)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows - (ends - lengths), windows)
        if not len(at):
            continue
        own = low[at]
        edges = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]), [True]]))
        a, b = at[edges[:-1]], at[edges[1:] - 1]
        text = owner[edges[:-1]]
        key = mix((total[b + WINDOW] - total[a]) * down[a] + (b - a).astype(np.uint64))
        begin = (ends - lengths)[text]
        for out, part in zip(found, (text + first, a - begin, b - begin, own[edges[:-1]], key), strict=True):
            out.append(part)
    return tuple(np.concatenate(part) for part in found)


def _first_of(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key and document, and which rows in it hold the smallest document of their key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return order, docs == docs[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]


def _trigger_place(triggers: np.ndarray, places: int) -> np.ndarray:
    """Triggers are the smallest of many hashes, so they are hashed again to spread evenly."""
    return ((mix(triggers) >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)


def _document_place(docs: np.ndarray, places: int) -> np.ndarray:
    return docs % places


def _parse(places: int):
    """Send the phrases to the place of their trigger.  A batch sends each phrase once, with its smallest document; for the
    others it is a repeat already, and they travel by document."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, len(b), BATCH)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            text, _, _, trigger, key = phrases(encode(batch.column("text").to_pylist()))
            docs = ids[text]
            order, first = _first_of(key, docs)
            trigger, key, docs = trigger[order], key[order], docs[order]
            once = np.concatenate([[True], (key[1:] != key[:-1]) | (docs[1:] != docs[:-1])]) if len(key) else first
            trigger, key, docs, first = trigger[once], key[once], docs[once], first[once]
            place = np.where(first, _trigger_place(trigger, places), _document_place(docs, places))
            order = np.argsort(docs, kind="stable")
            # A known repeat needs no trigger any more.
            table = pa.table([np.where(first, trigger, 0)[order], key[order], docs[order], ~first[order]], schema=_PHRASES)
            yield from packed(table, place[order], "phrases")

    return parsed


def _look_up(places: int):
    """The dictionary of one place's triggers: which phrases repeat, and which have to be compared further."""
    def looked_up(table):
        rows = opened(table.column("parcel").to_pylist(), _PHRASES)
        trigger, key, docs, known = (rows.column(c).to_numpy() for c in _PHRASES.names)
        out = [(docs[known], key[known], WHOLE)]
        trigger, key, docs = trigger[~known], key[~known], docs[~known]
        order, first = _first_of(key, docs)
        trigger, key, docs = trigger[order], key[order], docs[order]
        out.append((docs[~first], key[~first], WHOLE))
        trigger, key, docs = trigger[first], key[first], docs[first]
        order, least = _first_of(trigger, docs)
        trigger, key, docs = trigger[order], key[order], docs[order]
        # Triggers of which a later document has another phrase.
        mixed = np.isin(trigger, trigger[~least])
        out.append((docs[mixed], key[mixed], OPEN))
        return _answers(out, places)

    return looked_up


def _answers(parts: list[tuple], places: int) -> pa.Table:
    docs, keys = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    offsets = np.concatenate([np.broadcast_to(np.asarray(p[2], np.int32), len(p[0])) for p in parts])
    batches = list(packed(pa.table([docs, keys, offsets], schema=_FOUND), _document_place(docs, places), "found"))
    return pa.Table.from_batches(batches, schema=_PARCELS)


_PARCELS = pa.schema([("place", pa.int32()), ("kind", pa.string()), ("parcel", pa.binary())])


def _documents(table: pa.Table) -> pa.Table:
    """The rows of one place's documents, with their number in the first column."""
    parcels = [p for p, k in zip(table.column("parcel").to_pylist(), table.column("kind").to_pylist()) if k == "docs"]
    return opened(parcels, pa.ipc.open_stream(parcels[0]).schema)


def _by_document(table: pa.Table, docs: pa.Table) -> Iterator[tuple[int, str | None, np.ndarray, np.ndarray]]:
    """The documents of one place, each with its answers (phrases and offsets)."""
    kind = np.array(table.column("kind").to_pylist())
    parcels = table.column("parcel").to_pylist()
    found = opened([p for p, k in zip(parcels, kind) if k == "found"], _FOUND)
    ids, keys, offsets = (found.column(c).to_numpy() for c in _FOUND.names)
    order = np.argsort(ids, kind="stable")
    ids, keys, offsets = ids[order], keys[order], offsets[order]
    for doc, text in zip(docs.column(0).to_pylist(), docs.column("text").to_pylist(), strict=True):
        a, b = np.searchsorted(ids, [doc, doc + 1])
        yield doc, text, keys[a:b], offsets[a:b]


def _open_phrases(places: int):
    """The text of every phrase that has to be compared, sent to the place of its trigger."""
    def sent(table):
        docs, keys, texts, place = [], [], [], []
        for doc, text, found, offsets in _by_document(table, _documents(table)):
            found = found[offsets == OPEN]
            if not len(found):
                continue
            raw = encode([text])
            _, a, b, trigger, key = phrases(raw)
            _, once = np.unique(key, return_index=True)
            for i in once[np.isin(key[once], found)]:
                docs.append(doc)
                keys.append(key[i])
                texts.append(raw[0][a[i]: b[i] + WINDOW])
                place.append(trigger[i])
        rows = pa.table([pa.array(docs, pa.int64()), pa.array(keys, pa.uint64()), pa.array(texts, pa.binary())], schema=_TEXTS)
        return pa.Table.from_batches(list(packed(rows, _trigger_place(np.array(place, np.uint64), places), "texts")), schema=_PARCELS)

    return sent


def _compare(places: int):
    """Windows of dictionary phrases that also occur in a phrase of an earlier document."""
    def compared(table):
        rows = opened(table.column("parcel").to_pylist(), _TEXTS)
        docs, keys = rows.column("doc_id").to_numpy(), rows.column("phrase").to_numpy()
        texts = rows.column("text").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = lengths - WINDOW + 1
        owner = np.repeat(np.arange(len(texts)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        ranks = window_ranks(data, WINDOW)[(np.cumsum(lengths) - lengths)[owner] + offset] if len(owner) else np.zeros(0, np.int64)
        order, first = _first_of(ranks, docs[owner])
        later = order[~first]
        return _answers([(docs[owner[later]], keys[owner[later]], offset[later].astype(np.int32))], places)

    return compared


def _removed(text: bytes, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The edges of the runs to remove: start, end, start, end ..."""
    if not len(found):
        return np.zeros(0, np.int64)
    _, a, b, _, key = phrases([text])
    change = np.zeros(len(text) + 1, np.int64)
    whole = np.isin(key, found[offsets == WHOLE])
    np.add.at(change, a[whole], 1)
    np.add.at(change, b[whole] + WINDOW, -1)
    part = offsets >= 0
    order = np.argsort(key, kind="stable")
    low, high = (np.searchsorted(key[order], found[part], side) for side in ("left", "right"))
    times = high - low
    at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    starts = a[order[at]] + np.repeat(offsets[part], times)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    return np.flatnonzero(covered[1:] != covered[:-1])


def _cut(table):
    rows, docs = [], _documents(table)
    for _, text, found, offsets in _by_document(table, docs):
        raw = encode([text])[0]
        edges = _removed(raw, found, offsets)
        kept = raw
        if len(edges):
            stops = [0, *edges.tolist(), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(stops[::2], stops[1::2]))
        rows.append((len(raw), len(raw) - len(kept), len(edges) // 2, kept))
    counts = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
    return pa.table([docs.column("doc_id").cast(pa.int64()), *counts], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _digest(table):
    rows = _cut(table)
    digests = [hashlib.sha256(k).hexdigest() for k in rows.column("kept").to_pylist()]
    return rows.drop_columns("kept").append_column("kept_sha256", pa.array(digests, pa.string()))


def _text(table):
    # A cut inside a character leaves single bytes of it, which go as well.
    texts = [k.decode("utf-8", "ignore") for k in _cut(table).column("kept").to_pylist()]
    docs = _documents(table).remove_column(0)
    return docs.set_column(docs.column_names.index("text"), "text", pa.array(texts, pa.string()))


def _packed_documents(places: int):
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield from packed(pa.Table.from_batches([batch]), _document_place(ids, places), "docs")

    return sent


def _in_order(docs: DataFrame) -> DataFrame:
    """The documents behind the number that tells which is earlier: ``doc_id``, or one of its own above all ids for a row without."""
    number = free_name(docs.columns, "number")
    unnamed, row = numbered(docs.where("doc_id is null"), "unnamed-documents")
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias(number), *docs.columns).union(
        unnamed.select((F.lit((1 << 63) - 2) - F.col(row)).alias(number), *docs.columns))


def _cut_documents(docs: DataFrame, result, schema: str | StructType) -> DataFrame:
    rows = _in_order(docs)
    docs = rows.select(rows.columns[0], "text")
    # An odd number of places, so that ids with a common factor spread as well.
    places = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    texts, rows = (df.mapInArrow(_packed_documents(places), SCHEMA) for df in (docs, rows))
    found = written(docs.mapInArrow(_parse(places), SCHEMA).groupBy("place").applyInArrow(_look_up(places), SCHEMA), "phrases-found")
    compared = texts.union(found).groupBy("place").applyInArrow(_open_phrases(places), SCHEMA).groupBy("place").applyInArrow(_compare(places), SCHEMA)
    return rows.union(found).union(written(compared, "windows-found")).groupBy("place").applyInArrow(result, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the remaining bytes) of every document.

    Texts are UTF-8 bytes, null counts as empty, and a text shorter than 50 bytes never changes.  Repeats are judged on the texts as given, not on what is left of
    them, and repeats inside one document don't count.  Rows that share a ``doc_id`` are treated as one document's parts; a row without one is a document
    of its own, later than all that have one.
    Other columns are ignored.
    """
    return _cut_documents(docs.select("doc_id", "text"), _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``, and ``n_chars`` to match if they have it.

    Every row stays, with an empty text if all of it was a repeat, also if its ``doc_id`` is null or repeated.
    """
    out = _cut_documents(docs, _text, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of all documents, as digests."""
    return _cut_documents(read_table(spark, folder, "documents").select("doc_id", "text"), _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
