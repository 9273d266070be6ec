"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order.  A document's virtual
finish time is the number of its source's words up to and including it, divided by the source's target.
Sorting all documents by that time interleaves the sources in
proportion to their targets, and the mix ends at virtual time 1, where the
word budget is spent.  A source with a target above its own size goes round again, up to three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import free_name, numbered, written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be used.
MAX_PASSES = 3
#: Documents of one source that one task puts in order, on average.
BUCKET_ROWS = 5000


def word_count(text: Column) -> Column:
    """Words are runs of anything but space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its size and its target in words.

    All targets add up to the size of the whole table.  They follow the
    weights, except that no target exceeds ``passes`` times the source's
    size; what is cut off goes to the others by weight.  With the sources in order of limit
    per weight, the first k are at their limits, so one pass over running sums finds the share of the rest.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_limit = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    limit = F.col("source_size") * F.lit(passes)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("_ratio", limit / F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(every) - (F.sum(limit).over(upto) - limit))
                    / (F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight")))
        # The level that holds for all is the first one that its own source does not limit.
        .withColumn("_share", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(every)["_level"])
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.coalesce("_share", "_level")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document the mix takes, in the order of the mix.

    Returns doc_id, source, size, source_size, target, taken (words, each use counted) and virtual_finish (of the first use).
    The document at virtual time 1 is cut there, so a source's taken words are its target rounded down.
    The shuffle is a hash of ``doc_id`` and the text's hash, so reruns agree; equal rows are taken one after the other.
    Null texts have size 0 and are never taken; a null source is a source of its own, the last one.
    A source is ordered in many buckets of hash ranges, so one that holds most rows is spread over the cluster.
    Columns in ``keep`` are returned as well.
    """
    rows = written(
        docs.select(*keep, "doc_id", "source", word_count(F.col("text")).alias("size"),
                    F.xxhash64(F.lit(seed), "doc_id", "text").alias("_place")),
        "mix-sizes",
    )
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    buckets = per_source.select(F.max("_rows")).first()[0] or 0
    buckets = buckets // BUCKET_ROWS + 1
    rows = rows.withColumn("_bucket", F.pmod(F.shiftrightunsigned("_place", 16), F.lit(buckets)))
    sums = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(per_source.drop("_rows"), weights, passes)
    starts = (
        sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum").alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("s.source").alias("_source"), F.col("_bucket").alias("_b"), "_before", "source_size", "target")
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_place", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.sum("size").over(inside)
    # In pass p the document takes the words from p * source_size + start on, as far as the target goes.
    used = lambda p: F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - p * F.col("source_size") - F.col("_end") + F.col("size")))
    return (
        rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_end", end)
        .withColumn("taken", sum((used(p) for p in range(passes)), F.lit(0)).cast("long"))
        .withColumn("virtual_finish", F.when(F.col("target") > 0, F.col("_end") / F.col("target")))
        .select(*keep, "doc_id", "source", "size", "source_size", "target", "taken", "virtual_finish")
        .orderBy(F.asc_nulls_last("virtual_finish"), "doc_id")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """The documents that the mix takes, one row for each use, with all their columns.

    A document of which the mix takes only a part is used whole if that is at least half of it.
    Every row counts for itself, also if its ``doc_id`` is null or repeated.
    """
    uses = free_name(docs.columns, "uses")
    rows, row = numbered(docs, "mix-documents")
    taken = mix_sources(rows, weights, passes, keep=(row,)).select(row, F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias(uses))
    return (
        rows.join(taken.where(F.col(uses) > 0), row)
        .withColumn(uses, F.explode(F.sequence(F.lit(1), F.col(uses))))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))
