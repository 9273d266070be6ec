"""A manifest of a dataset as Merkle trees, and the check of a copy against it.

Every document is a leaf, every eight neighbours share a parent, and each language has a tree.  The trees'
tops are the leaves of one more tree, whose top stands for the whole dataset.

Nodes are kept in append logs in the order of their completion (postorder): a node follows all
that is below it.  A builder takes an aligned block of leaves, writes that block's part of the log and hands its last node on to
the next level of builders.  Where a node stands in the log follows from the sizes of the subtrees before it, so
proofs are read from the log by position, without a search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..operators.ordinal import ordinal_within
from .tables import written

FANOUT = 8
#: Levels that one builder completes, and the leaves it takes.
BUILT_LEVELS = 3
BLOCK = FANOUT ** BUILT_LEVELS
#: Fields that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_TEXTS = ArrayType(StringType())
#: What tells the trees of the languages apart; never null.
_TREE = ["named", "language"]


def digest(data: str) -> str:
    """SHA-256 of some digests and values as text, in lower-case hex."""
    return hashlib.sha256(data.encode("ascii")).hexdigest()


def leaf_digest(*fields: str) -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its value; a null is a minus sign."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(part(F.col(f).cast("string")) for f in fields)), 256)


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where a node stands in the log of a tree: the number of nodes that are complete before it.

    Up to its own level these are the subtrees that end where it ends or earlier; above it, those that end before it begins.
    """
    begin, end = index * FANOUT ** level, min((index + 1) * FANOUT ** level, leaves)
    return sum(-(-end // FANOUT ** k) for k in range(level + 1)) + sum(begin // FANOUT ** k for k in range(level + 1, height + 1)) - 1


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are completed, as leaves are appended one by one."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(node: str, level: int, last: bool) -> None:
        log.append(node)
        if level < height:
            run = open_runs[level]
            run.append(node)
            if len(run) == FANOUT or last:
                above = digest("".join(run))
                run.clear()
                complete(above, level + 1, last)

    for i, leaf in enumerate(leaves):
        complete(leaf, 0, i == len(leaves) - 1)
    return log


def proofs(log: list[str], leaves: int, height: int) -> Iterator[tuple[list[str], list[str]]]:
    """For every leaf, the digests left and those right of its ancestor in their run, level by level."""
    runs: dict[tuple[int, int], list[str]] = {}
    for level in range(height):
        width = -(-leaves // FANOUT ** level)
        for first in range(0, width, FANOUT):
            runs[level, first // FANOUT] = [log[position(level, i, leaves, height)] for i in range(first, min(first + FANOUT, width))]
    for leaf in range(leaves):
        left, right = [], []
        for level in range(height):
            at = leaf // FANOUT ** level
            run = runs[level, at // FANOUT]
            left.append("".join(run[: at % FANOUT]))
            right.append("".join(run[at % FANOUT + 1:]))
        yield left, right


def fold(leaf: Column, path: Column) -> Column:
    """The top that follows from a leaf and the digests beside its ancestors."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all the digests that a proof consists of, from the leaf's neighbours upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _build(nodes: DataFrame, tree: list[str]) -> DataFrame:
    """One level of builders: a row for every block, with its part of the log.

    ``nodes`` has the columns of ``tree`` (never null), ``at`` (position in the tree, from 0), ``node`` and ``payload``.
    """
    blocks = nodes.groupBy(*tree, F.floor(F.col("at") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "node", "payload"))).alias("leaves"))

    def logged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 16) for b in batches for at in range(0, len(b), 16)):
            logs, heights = [], []
            for block, leaves in zip(batch.column("block").to_pylist(), batch.column("leaves"), strict=True):
                own = leaves.values.field("node").to_pylist()
                # The last of several blocks is built to the height of the others.  A first block that isn't full is the only one.
                heights.append(BUILT_LEVELS if block else height_of(len(own)))
                logs.append(append_log(own, heights[-1]))
            yield batch.append_column("height", pa.array(heights, pa.int32())).append_column("log", pa.array(logs, pa.list_(pa.string())))

    schema = StructType([*blocks.schema, StructField("height", IntegerType()), StructField("log", _TEXTS)])
    return written(blocks.mapInArrow(logged, schema), "node-log")


def _with_path_above(blocks: DataFrame, tree: list[str], above: DataFrame | None) -> DataFrame:
    """Blocks with the digests beside the path from their last node to the top, which ``above`` has for a block's position ``at``."""
    if above is None:
        return blocks.withColumns({side: F.array().cast("array<string>") for side in ("left", "right")})
    return blocks.join(above.select(*tree, F.col("at").alias("block"), "left", "right"), [*tree, "block"])


def _leaves(blocks: DataFrame, *keep: str) -> DataFrame:
    """Every leaf of some blocks: the columns ``keep``, the fields in ``leaves``, and the digests beside its path to the top."""
    given = blocks.select(*keep, "leaves", "log", "height", "left", "right")
    item = given.schema["leaves"].dataType.elementType

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 4) for b in batches for at in range(0, len(b), 4)):
            leaves = batch.column("leaves")
            counts = np.diff(leaves.offsets.to_numpy())
            lefts, rights = [], []
            for n, log, height, left, right in zip(counts.tolist(), *(batch.column(c).to_pylist() for c in ("log", "height", "left", "right")), strict=True):
                for a, b in proofs(log, n, height):
                    lefts.append(a + left)
                    rights.append(b + right)
            owner = pa.array(np.repeat(np.arange(len(batch)), counts))
            rows = leaves.flatten()
            out = {c: batch.column(c).take(owner) for c in keep} | {f.name: rows.field(f.name) for f in item}
            yield pa.RecordBatch.from_pydict(out | {"left": pa.array(lefts, pa.list_(pa.string())), "right": pa.array(rights, pa.list_(pa.string()))})

    schema = StructType([*given.select(*keep).schema, *item, StructField("left", _TEXTS), StructField("right", _TEXTS)])
    return given.mapInArrow(found, schema)


def _tree(nodes: DataFrame, tree: list[str]) -> tuple[DataFrame, Callable[[DataFrame | None], DataFrame]]:
    """Build trees over ``nodes``.

    Returns the top node of each, and a function that gives the lowest blocks with the digests beside their path, up to the top of a tree above if there is one.
    """
    levels = [_build(nodes, tree)]
    top = lambda: levels[-1].select(*tree, F.col("block").alias("at"), F.element_at("log", -1).alias("node"), F.lit(None).cast("string").alias("payload"))
    while not levels[-1].where("block > 0").isEmpty():
        levels.append(_build(top(), tree))

    def blocks(above: DataFrame | None) -> DataFrame:
        for level in reversed(levels[1:]):
            above = _leaves(_with_path_above(level, tree, above), *tree)
        return _with_path_above(levels[0], tree, above)

    return top().drop("at", "payload"), blocks


def build_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of some documents: one row for every block of up to 512 leaves, with its part of the log and its path to the root.

    Leaves of a language are in order of ``doc_id``, null first, then of their digest, so equal rows
    and repeated ids have a defined place.  Languages are in byte order, null first.  A missing value is part of the leaf as such.  Columns other than ``FIELDS`` don't count.
    """
    keys = F.col("lang").isNotNull().alias("named"), F.coalesce("lang", F.lit("")).alias("language")
    leaves = ordinal_within(docs.select(*keys, "doc_id", leaf_digest(*FIELDS).alias("node")), _TREE, ["doc_id", "node"], "at", kind="long")
    tops, blocks = _tree(leaves.select(*_TREE, (F.col("at") - 1).alias("at"), "node", F.col("doc_id").alias("payload")), _TREE)
    tops = ordinal_within(tops.select(F.lit(0).alias("dataset"), *_TREE, "node"), ["dataset"], _TREE, "at", kind="long")
    root, top_blocks = _tree(tops.select("dataset", (F.col("at") - 1).alias("at"), "node", F.struct(*_TREE).alias("payload")), ["dataset"])
    subroots = written(
        _leaves(top_blocks(None), "dataset").join(root.select("dataset", F.col("node").alias("root")), "dataset")
        .select("payload.*", F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "left", "right", "root"), "subroots"
    )
    return written(blocks(subroots).join(subroots.select(*_TREE, "subroot", "root"), _TREE), "manifest")


def _documents(manifest: DataFrame) -> DataFrame:
    found = _leaves(manifest, *_TREE, "subroot", "root")
    lang = F.when(F.col("named"), F.col("language")).alias("lang")
    copied = [c for c in found.columns if c == "copied"]
    return found.select(F.col("payload").alias("doc_id"), lang, F.col("node").alias("leaf"), "subroot", "root", F.arrays_zip("left", "right").alias("path"), *copied)


def document_proofs(manifest: DataFrame) -> DataFrame:
    """doc_id, lang, leaf, subroot, root and path of every document of a manifest.

    ``path`` has the digests left and right of the leaf's ancestor in its run of up to eight, for each level from the leaf up to the root.
    """
    return _documents(manifest)


def _occurrence(rows: DataFrame) -> DataFrame:
    """Number the rows that share an id, so that each has one counterpart in a copy."""
    return rows.withColumn("occurrence", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))


def verify_copy(manifest: DataFrame, copy: DataFrame) -> DataFrame:
    """The documents of a manifest with ``folded_root`` and ``verified``: whether each is unchanged in ``copy``.

    The root is worked out anew from the copy's document and the manifest's digests beside it.  A document that the copy lacks has a
    null ``folded_root`` and is not verified; documents that only the copy has are left out.  Rows that share an id are compared in order of their leaves.
    """
    given = _occurrence(manifest.select(*_TREE, "block", F.inline("leaves")).select(*_TREE, "block", "at", F.col("node").alias("leaf"), F.col("payload").alias("doc_id")))
    now = _occurrence(copy.select("doc_id", leaf_digest(*FIELDS).alias("leaf")))
    now = now.select(F.col("doc_id").alias("copy_id"), F.col("occurrence").alias("copy_occurrence"), F.col("leaf").alias("copied"))
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("occurrence") == F.col("copy_occurrence"))
    found = given.join(now, same, "left").groupBy(*_TREE, "block").agg(F.sort_array(F.collect_list(F.struct("at", "copied"))).alias("copies"))
    both = F.zip_with("leaves", "copies", lambda leaf, own: leaf.withField("copied", own["copied"]))
    rows = _documents(manifest.join(found, [*_TREE, "block"]).withColumn("leaves", both))
    rows = rows.withColumn("folded_root", fold(F.col("copied"), F.col("path"))).drop("copied")
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
