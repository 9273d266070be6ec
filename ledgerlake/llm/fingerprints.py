"""SimHash fingerprints of documents, and the search for close ones.

Every term (a run of five words) votes with its hash: a set bit counts +1, a
clear bit -1, and a term that occurs n times votes n times.  The signs of the
128 sums are the fingerprint, so texts that share most terms differ in few
bits.  Work and memory are linear in the text; nothing is kept per term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import written
from .tokens import encode, mix, shingle_hashes, word_hashes

BITS = 128
TERM_WORDS = 5
#: Fingerprints at most this many bits apart count as close.  That takes tables of 25 bits, enough to tell tens of
#: millions of documents apart; with a larger radius the tables get so coarse that chance matches outnumber the rest.
RADIUS = 9


def simhash(texts: list[str | None]) -> list[str]:
    """Fingerprints as 32 hexadecimal digits; a text without words gives zeros."""
    terms, bounds = shingle_hashes(*word_hashes(encode(texts)), TERM_WORDS)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    step = 1 << 16
    votes = np.zeros((len(texts), BITS), np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for at in range(0, len(terms), step):
        part, own = terms[at: at + step], owner[at: at + step]
        both = np.stack([part, mix(part + np.uint64(0x632BE59BD9B4E019))], axis=1)
        bits = np.unpackbits(both.view(np.uint8).reshape(len(part), BITS // 8), axis=1)
        first = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    out = np.packbits(votes * 2 > np.diff(bounds)[:, None], axis=1)
    return [row.tobytes().hex() for row in out]


def likeness(a: str, b: str) -> float:
    """The share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - (int(a, 16) ^ int(b, 16)).bit_count() / BITS


def spliced(text: str | None, following: str | None) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    text, following = text or "", following or ""
    part = len(text) // 3
    return text[: len(text) - part] + following[:part]


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents in descending ``doc_id`` order, in blocks, each followed by its successor.

    The blocks are ranges of ids with about equal row counts.  The first
    document of each block also goes to the block before it (that of the
    first block to the last), flagged ``follower``.  One number per block is all that the driver sees.
    """
    at = docs.select("doc_id", "text").withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    cuts = at.where("doc_id is not null").approxQuantile("_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        at = Bucketizer(splits=splits, inputCol="_id", outputCol="_block").transform(at)
    else:
        at = at.withColumn("_block", F.lit(0.0))
    heads = at.groupBy("_block").agg(F.max("doc_id").alias("doc_id"))
    heads = sorted(heads.where("doc_id is not null").collect(), key=lambda r: -r["_block"])
    before = [(r["doc_id"], heads[i - 1]["_block"]) for i, r in enumerate(heads)]
    to = docs.sparkSession.createDataFrame(before or [(0, 0.0)], "doc_id long, _to double")
    places = F.array(
        F.struct(F.col("_block").alias("block"), F.lit(False).alias("follower")),
        F.struct(F.col("_to").alias("block"), F.lit(True).alias("follower")),
    )
    return (
        at.join(F.broadcast(to), "doc_id", "left")
        .select("doc_id", "text", F.explode(places).alias("p"))
        .where("p.block is not null")
        .select("doc_id", "text", "p.block", "p.follower")
        .repartition(blocks, "block")
        .sortWithinPartitions(F.desc("block"), "follower", F.desc_nulls_last("doc_id"), "text")
    )


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "block", "follower")), strict=True))
        rows = ([held] if held else []) + rows
        if not rows:
            continue
        held = rows[-1]
        yield from _fingerprinted(rows)
    if held and not held[3]:
        # Only a table whose ids are all null has no follower for its last row.
        yield from _fingerprinted([held, held])


def _fingerprinted(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
    for at in range(0, len(pairs), 2000):
        part = pairs[at: at + 2000]
        own = [a[1] or "" for a, _ in part]
        edited = [spliced(a[1], b[1]) for a, b in part]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([a[0] for a, _ in part], pa.int64()),
            "next_id": pa.array([b[0] for _, b in part], pa.int64()),
            "n_chars": pa.array(map(len, own), pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
            "fingerprint": simhash(own),
            "edited_fingerprint": simhash(edited),
        })


def bits_apart(a: str, b: str):
    """Column: in how many of the 128 bits two fingerprint columns differ."""
    half = lambda c, at: F.conv(F.substring(c, at, 16), 16, -10).cast("long")
    return sum((F.bit_count(half(a, at).bitwiseXOR(half(b, at))) for at in (1, 17)), F.lit(0))


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query fingerprint and a stored one at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint`` of distinct values.  The 128 bits are cut into so many blocks that one of them differs in a
    single bit at most.  Stored fingerprints have one key for each block; queries look for each block as it is and with every bit flipped.
    """
    blocks = radius // 2 + 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    bits = lambda c: F.concat(*(F.lpad(F.conv(F.substring(c, at, 8), 16, 2), 32, "0") for at in (1, 9, 17, 25)))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        part = lambda i: F.conv(F.substring(F.col("_bits"), cuts[i] + 1, cuts[i + 1] - cuts[i]), 2, -10).cast("long")
        rows = df.select(F.col("fingerprint").alias(name), bits("fingerprint").alias("_bits"))
        return rows.select(name, F.posexplode(F.array(*map(part, range(blocks)))).alias("block", "bits"))

    width = max(b - a for a, b in zip(cuts, cuts[1:]))
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(width)))
    wanted = keyed(queries, "query").select("query", "block", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("bits"))
    return (
        wanted.join(keyed(prints, "fingerprint").hint("merge"), ["block", "bits"])
        .where(bits_apart("query", "fingerprint") <= radius)
        .select("query", "fingerprint").distinct()
    )


def compare_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited copy, and search for close documents.

    The edited copy has its last third replaced by the start of the next document in descending ``doc_id`` order (the first follows the last).
    Null texts count as empty; equal texts get equal fingerprints; other columns are ignored; an empty table gives no rows.
    ``n_close`` is the number of documents, itself included, within ``RADIUS`` bits; documents whose id is divisible by 20 are the queries, others have null.
    The joins are merge joins, as every side grows with the documents and a broadcast would pass through the driver.
    """
    spark = docs.sparkSession
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, next_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    prints = written(in_blocks(docs, blocks).mapInArrow(_edited_rows, schema), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")).dropDuplicates(["next_id"])
    distinct = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    queries = prints.where("doc_id % 20 = 0").select("fingerprint").distinct()
    close = (
        close_fingerprints(queries, distinct).join(distinct.hint("merge"), "fingerprint")
        .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_close"))
    )
    share = lambda a, b: 1 - bits_apart(a, b) / F.lit(float(BITS))
    return (
        prints.join(following.hint("merge"), "next_id", "left").join(close.hint("merge"), "fingerprint", "left")
        .select(
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            share("fingerprint", "edited_fingerprint").alias("near_edited"),
            share("fingerprint", "next_fingerprint").alias("near_next"),
            F.when(F.col("doc_id") % 20 == 0, F.col("n_close")).alias("n_close"),
        )
    )


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, beside those of their edited copies."""
    return compare_edits(read_table(spark, folder, "documents"))
