"""Near-duplicate embeddings by an inverted-file index with product quantisation.

Coarse centroids split the vectors into inverted lists.  What is left of each
vector after subtracting its centroid is cut into subspaces and stored as one small code
for each.  A query visits every list that its near duplicates can fall into, sums
table-lookup distances over the codes, and computes the exact cosine only for
vectors that may be close enough.

Equal vectors are one entry with a count.  Links are added up and reduced to
a spanning forest inside each task, so a large group of near copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .tables import written

COSINE = 0.98
#: The index is fitted on at most this many vectors for each list, and has at most ``MOST_LISTS`` lists.
SAMPLE_PER_LIST = 16
MOST_LISTS = 4096
SUBSPACES = 8
CODES = 64
#: Entries of one list that a task compares with as many queries; longer lists are cut into blocks.
BLOCK = 2000


def k_means(x: np.ndarray, k: int, turns: int = 8, seed: int = 1) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(turns):
        own = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(x[i: i + 4096], centres).argmin(1) for i in range(0, len(x), 4096)])


class VectorIndex:
    """Centroids of the lists and codebooks of the subspaces, for unit vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int, cosine: float = COSINE):
        self.reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
        self.centres = k_means(sample, lists)
        self.apart = np.sqrt(distances(self.centres, self.centres))
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, p], CODES) for p in self.parts]

    def probes(self, x: np.ndarray) -> list[np.ndarray]:
        """Per vector, the lists that its near duplicates can fall into, its own first."""
        far = distances(x, self.centres)
        own = far.argmin(1)
        # A near duplicate is at most ``reach`` away, also if it lies straight towards the other centroid.
        slack = 2 * self.reach * self.apart[own]
        near = far - far[np.arange(len(x)), own][:, None] <= slack
        return [np.concatenate([[o], np.setdiff1d(np.flatnonzero(row), o)]) for o, row in zip(own, near, strict=True)]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each residual is from what its codes stand for."""
        codes = np.stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        lost = sum(((rest[:, p] - b[codes[:, i]]) ** 2).sum(1) for i, (p, b) in enumerate(zip(self.parts, self.books, strict=True)))
        return codes, np.sqrt(lost)

    def candidates(self, queries: np.ndarray, codes: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and entry that the table distances can't rule out."""
        total = np.zeros((len(queries), len(codes)))
        for i, (p, b) in enumerate(zip(self.parts, self.books, strict=True)):
            total += distances(queries[:, p], b)[:, codes[:, i]]
        return np.nonzero(total <= (self.reach + lost + 1e-6) ** 2)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1))[:, None]


def _forest(q: np.ndarray, s: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every node of the pairs (q, s) to the smallest node of its component: as many links as nodes at most."""
    nodes, at = np.unique(np.concatenate([left[q], right[s]]), return_inverse=True)
    a, b = at[: len(q)], at[len(q):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return nodes, nodes[label]


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors link when their labels are equal and their cosine, in double precision, is at least ``cosine``.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.  A vector without a label, null, of zero length, or with null or
    non-finite components links with nothing, as do vectors of different dimension.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & F.col("x").isNotNull() & finite & F.exists("x", lambda v: v != 0)
    same = given.where(usable).groupBy("label", "x")
    entries = written(same.agg(F.min("vec_id").alias("key"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("x")), "vectors")

    links, linked = [], []
    for dim, n in sorted((r["dim"], r["count"]) for r in entries.groupBy("dim").count().collect()):
        lists = int(min(MOST_LISTS, np.ceil(2 * np.sqrt(n))))
        own = entries.where(F.col("dim") == dim)
        place = F.pmod(F.xxhash64("key", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
        sample = own.where(place < SAMPLE_PER_LIST * lists / n).select("x").toArrow().column("x").combine_chunks()
        if not len(sample):
            sample = own.select("x").limit(1).toArrow().column("x").combine_chunks()
        index = spark.sparkContext.broadcast(VectorIndex(_unit(_rows(sample)), lists, cosine))
        found = written(_search(own, index, cosine), "vector-links")
        links.append(found.where("n > 0").select(F.col("a").alias("key"), "n"))
        linked.append(found.where("n = 0").select("a", "b"))

    none = spark.createDataFrame([], "key long, n long"), spark.createDataFrame([], "a long, b long")
    counts, edges = none
    for more, pairs in zip(links, linked, strict=True):
        counts, edges = counts.union(more), edges.union(pairs)
    counts = counts.groupBy("key").agg(F.sum("n").alias("n"))
    groups = connected_components(edges)
    known = (
        entries.join(counts, "key", "left").join(groups, F.col("key") == F.col("node"), "left")
        .select("label", "x", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component_id"))
    )
    return (
        given.join(known, ["label", "x"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _search(entries: DataFrame, index, cosine: float) -> DataFrame:
    """Rows (a, b, n): with n = 0 a link of the spanning forest, else the number of vectors that ``a`` links to."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = index.value.probes(_unit(_rows(batch.column("x")))) if len(batch) else []
            yield batch.append_column("lists", pa.array([row.tolist() for row in lists], pa.list_(pa.int32())))

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in entries.schema)}, lists array<int>"
    rows = written(entries.mapInArrow(placed, schema), "vector-lists")
    stored = rows.withColumn("list", F.col("lists")[0])
    # A list longer than a block is compared block by block: entries by their own, queries by theirs.
    sizes = stored.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = lambda: F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    every = lambda: F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    shape = ["label", "list", "key", "copies", "x"]
    stored = stored.join(sizes, ["label", "list"]).select(*shape, block().alias("mine"), every().alias("theirs"), F.lit(True).alias("stored"))
    queries = (
        rows.withColumn("list", F.explode("lists")).join(sizes, ["label", "list"])
        .select(*shape, every().alias("mine"), block().alias("theirs"), F.lit(False).alias("stored"))
    )

    def compared(key, table):
        at = index.value
        is_stored = table.column("stored").combine_chunks()
        s, q = table.filter(is_stored), table.filter(pc.invert(is_stored))
        if not len(s) or not len(q):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        centre = at.centres[key[1].as_py()]
        xs, xq = (_unit(_rows(t.column("x").combine_chunks())) for t in (s, q))
        ks, kq, copies = s.column("key").to_numpy(), q.column("key").to_numpy(), s.column("copies").to_numpy()
        codes, lost = at.encode(xs - centre)
        left, right = [], []
        for first in range(0, len(xq), 256):
            i, j = at.candidates(xq[first: first + 256] - centre, codes, lost)
            for k in range(0, len(i), 1 << 16):
                a, b = i[k: k + (1 << 16)] + first, j[k: k + (1 << 16)]
                close = (np.einsum("ij,ij->i", xq[a], xs[b]) >= cosine) & (kq[a] != ks[b])
                left.append(a[close])
                right.append(b[close])
        a, b = (np.concatenate(side) if side else np.zeros(0, int) for side in (left, right))
        n = np.bincount(a, weights=copies[b], minlength=len(kq)).astype(np.int64)
        some = np.flatnonzero(n)
        node, root = _forest(a, b, kq, ks)
        return pa.table({"a": np.concatenate([kq[some], node]), "b": np.concatenate([kq[some], root]), "n": np.concatenate([n[some], np.zeros(len(node), np.int64)])})

    return stored.union(queries).groupBy("label", "list", "mine", "theirs").applyInArrow(compared, "a long, b long, n long")


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
