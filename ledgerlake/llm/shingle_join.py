"""Exact similarity join of documents on their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of 0.8 or
more.  So a document with n shingles shares at least T = ceil(0.8 n) with every partner.
The search for that many common entries follows DivideSkip: set the T - k longest inverted lists of each document aside.
A partner then occurs at least k times in the other, short lists, which Spark merges by
sorting on the shingle.  The long lists are never merged: the sets of each
candidate pair are probed for each other's shingles by binary search, and
pairs that reach the required overlap stay.

Which lists are long is counted over all documents, in a table of fixed size.

Documents with equal sets are one entry throughout.  Groups of near copies are
not expanded into pairs: in a few turns every entry is tested against one partner of another component, and
only then all pairs that are still in different components are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .tables import written
from .tokens import encode, mix, parts, shingle_hashes, word_hashes

WORDS = 5
#: Least similarity in percent.
PERCENT = 80
#: A pair must meet in this many short lists.  Sets of up to three shingles have no partners but equal ones.
MATCHES = 4
#: The lengths of all lists are added up in this many places, by the last bits of the shingle.
PLACES = 1 << 21
_SLICE = 1 << 15
#: Turns that test one partner of each entry.  They save work only: all pairs left are tested afterwards.
TURNS = 4


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, bounds = shingle_hashes(*word_hashes(encode(texts)), WORDS)
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(shingles[a:b])


def set_key(own: np.ndarray) -> int:
    """One number for a whole set; equal for equal sets."""
    return int((mix(own + np.uint64(0x51ED2701)).sum(dtype=np.uint64) + np.uint64(len(own))).astype(np.int64))


def parity(own: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of shingles falls to place i of about twice as many places.

    Two sets differ in at least as many elements as their parities differ in bits.
    """
    places = 1 << max(6, int(2 * len(own)).bit_length())
    return np.packbits(np.bincount((own & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def enough(overlap: int, n: int, m: int, percent: int = PERCENT) -> bool:
    return 100 * overlap >= percent * (n + m - overlap)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        rows = [(set_key(s), len(s), parity(s)) for s in shingle_sets(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "key": pa.array([r[0] for r in rows], pa.int64()),
            "n": pa.array([r[1] for r in rows], pa.int64()), "parity": pa.array([r[2] for r in rows], pa.binary()),
        })


def list_lengths(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each place occur in all documents.

    Shingles that share a place add up.  That only changes the order in which lists are set aside, and any order gives the same links.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.int64)
        for batch in parts(batches):
            shingles, _ = shingle_hashes(*word_hashes(encode(batch.column("text").to_pylist())), WORDS)
            counts += np.bincount((shingles & np.uint64(PLACES - 1)).astype(np.int64), minlength=PLACES)
        for at in range(0, PLACES, _SLICE):
            own = counts[at: at + _SLICE]
            yield pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int32()), "counts": pa.array([own.astype(np.min_scalar_type(own.max())).tobytes()], pa.binary())})

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(_SLICE, np.int64)
        for own in table.column("counts").to_pylist():
            total += np.frombuffer(own, f"u{len(own) // _SLICE}")
        return pa.table({"at": table.column("at")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    form = "at int, counts binary"
    lengths = np.zeros(PLACES, np.int64)
    for row in docs.select("text").mapInArrow(counted, form).groupBy("at").applyInArrow(added, form).collect():
        lengths[row["at"]: row["at"] + _SLICE] = np.frombuffer(row["counts"], np.int64)
    return lengths


def short_lists(own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The shingles of a set whose lists are merged: all but the T - ``MATCHES`` with the longest lists."""
    merged = len(own) - -(-PERCENT * len(own) // 100) + MATCHES
    return own[np.argsort(lengths[(own & np.uint64(PLACES - 1)).astype(np.int64)], kind="stable")[:merged]]


def among_shortest(n: Column, place: Column, m: Column) -> Column:
    """Whether a list counts for a pair of sets of n and m shingles, from its place in the order of the first one's lists.

    All sets have their lists in the same order.  Two that link share so many that ``MATCHES`` are among the shortest of each; the closer the sizes, the fewer lists that takes.
    """
    return place < n - F.ceil(PERCENT * (n + m) / (100 + PERCENT)) + MATCHES


def _short_lists(docs: DataFrame) -> DataFrame:
    """``key``, ``n``, ``place`` and ``shingle`` for the shingles of every document whose lists are merged, the shortest list at place 0."""
    shared = docs.sparkSession.sparkContext.broadcast(list_lengths(docs))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows = {}
            for own in shingle_sets(batch.column("text").to_pylist()):
                if len(own) >= MATCHES and (key := set_key(own)) not in rows:
                    rows[key] = len(own), short_lists(own, shared.value).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(rows, pa.int64()), "n": pa.array([n for n, _ in rows.values()], pa.int32()),
                "shingles": pa.array([s for _, s in rows.values()], pa.list_(pa.int64())),
            })

    return docs.select("text").mapInArrow(chosen, "key long, n int, shingles array<long>").select("key", "n", F.posexplode("shingles").alias("place", "shingle"))


def _tested(test, *columns: str):
    """An Arrow function that keeps the pairs for which ``test`` holds."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            given = [batch.column(c).to_pylist() for c in columns]
            yield batch.select(["a", "b"]).filter(pa.array([test(*row) for row in zip(*given, strict=True)], pa.bool_()))

    return kept


def _may_link(n: int, m: int, x: bytes, y: bytes) -> bool:
    most = (n + m - least_difference(x, y)) // 2 if enough(min(n, m), n, m) else 0
    return enough(most, n, m)


def _overlap(x: bytes, y: bytes) -> bool:
    """Probe the larger set for every element of the smaller one."""
    x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return enough(int((y[at] == x).sum()), len(x), len(y))


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs of anything but white space, A-Z lower-cased.  A text of one to four words is one shingle; a null or empty text has none and
    links with nothing.  ``component_id`` is the smallest ``doc_id`` reachable by links, its own included.  Other columns are ignored.
    Rows with the same ``doc_id`` each count as a document and give a row; a null ``doc_id`` is never the smallest.
    """
    docs = docs.select("doc_id", "text")
    sets = written(docs.mapInArrow(_summaries, "doc_id long, key long, n long, parity binary"), "shingle-sets")
    entries = written(
        sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.any_value("n").alias("n"), F.any_value("parity").alias("parity")), "shingle-entries"
    )
    lists = _short_lists(docs).repartition("shingle")
    several = lists.groupBy("shingle").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("shingle")
    lists = written(lists.join(several, "shingle").distinct(), "short-lists")
    # Of near copies, the one with the fewest edits shares its lists with the most others, and links with the most.
    common = lists.join(lists.groupBy("shingle").count(), "shingle").groupBy("key").agg(F.sum("count").alias("common"))
    lists = written(lists.join(common, "key"), "short-lists")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "shingles": pa.array(sets, pa.binary())})

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda df, to: df.select(*(F.col(c).alias(to if c == "key" else f"{c}_{to}") for c in df.columns))
        small = entries.select("key", "n", "parity")
        bounded = pairs.join(side(small, "a"), "a").join(side(small, "b"), "b").mapInArrow(_tested(_may_link, "n_a", "n_b", "parity_a", "parity_b"), "a long, b long")
        bounded = written(bounded, "candidates")
        # Only documents that are still in a pair have their sets made.  Written first, a short list of them is broadcast and no text moves.
        wanted = written(bounded.select(F.col("a").alias("key")).union(bounded.select("b")).distinct().join(entries, "key").select("key", "doc_id"), "candidate-documents")
        full = written(docs.join(wanted, "doc_id").select("key", "text").mapInArrow(full_sets, "key long, shingles binary"), "full-sets")
        return written(
            bounded.join(side(full, "a"), "a").join(side(full, "b"), "b").mapInArrow(_tested(_overlap, "shingles_a", "shingles_b"), "a long, b long"), "links"
        )

    def placed_in(found: DataFrame | None, turn: int) -> DataFrame:
        """The short lists with each entry's component, the list's head and whether the entry is outside the head's component.

        The head is the member of the list's first component that has most in common with others.  Later turns mix that with chance,
        as two near copies of one text can link with a third and not with each other.
        """
        rows = lists.withColumn("component", F.col("key")) if found is None else (
            lists.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        )
        order = -F.col("common") if found is None else -F.col("common") * (1 + F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1000)) / 1000)
        first = F.lit(0) if found is None else F.col("component")
        heads = rows.groupBy("shingle").agg(F.min_by(F.struct("component", "key"), F.struct(first, order, "key")).alias("head"))
        return rows.join(heads, "shingle").select("shingle", "key", "n", "place", "component", F.col("head.key").alias("head"), (F.col("component") != F.col("head.component")).alias("outside"))

    # A link still to be found joins two components, so one of its ends is outside the component of the list's head.
    # In each turn those ends meet the head with which they share most short lists.
    placed, links = placed_in(None, 0), None
    for turn in range(1, TURNS + 1):
        shared = placed.where("outside").groupBy("key", "head").count().where(F.col("count") >= MATCHES)
        new = linked(shared.groupBy("key").agg(F.max_by("head", F.struct("count", "head")).alias("head")).select(F.col("key").alias("a"), F.col("head").alias("b")))
        links = new if links is None else links.union(new)
        placed = placed_in(connected_components(links), turn)
    others = placed.where("outside").select("shingle", F.col("key").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place"), F.col("component").alias("other_component"))
    # Of two ends outside, only one brings the pair, so that each common list counts once.
    met = (F.col("component") != F.col("other_component")) & (~F.col("outside") | (F.col("other") < F.col("key")))
    n, m = F.col("n"), F.col("m")
    met &= (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & among_shortest(n, F.col("place"), m) & among_shortest(m, F.col("other_place"), n)
    rest = (
        others.join(placed, (others["shingle"] == placed["shingle"]) & met)
        .groupBy(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).count().where(f"count >= {MATCHES}").drop("count")
    )
    groups = connected_components(links.union(linked(rest)))
    grouped = sets.join(groups, F.col("key") == F.col("node"), "left").withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "key")))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_documents(read_table(spark, folder, "documents"))
