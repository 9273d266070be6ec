"""Row numbers within a group that stay balanced when one group is huge.

``row_number().over(Window.partitionBy(ledger))`` sends every row of a
ledger to one task; a ledger holding a third of the data would then run in
a single task.  ``ordinal_within`` instead range-partitions on
(group keys, order keys), so a hot group is spread over many partitions,
numbers rows locally in each sorted partition, and adds the counts of the
group's rows in earlier partitions.  The per-(partition, group) count table
has at most partitions + groups rows; the join back is left to adaptive
execution, which broadcasts it when its measured size allows.

The order must be total (end with a unique column) so that a recomputed
partition numbers its rows the same way.  The range-partitioned rows are
written once to the shared folder and both branches read that copy:
range bounds come from sampling, and two evaluations of a shuffled input
could otherwise sample different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def _sort_key(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def ordinal_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    name: str = "n",
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``keys`` group in ``order``, as type ``kind``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [_sort_key(c) for c in order]
    key_cols = [F.col(k) for k in keys]
    ranged = (
        df.repartitionByRange(n_parts, *key_cols, *order_exprs)
        .sortWithinPartitions(*key_cols, *order_exprs)
        .withColumn("_pid", F.spark_partition_id())
        # Position inside the sorted partition; the low 33 bits of the id.
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    path = scratch_path(spark, "ordinal")
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    starts = ranged.groupBy("_pid", *keys).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).drop("_cnt")
    return (
        ranged.join(offsets, ["_pid", *keys])
        .withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_start") + 1).cast(kind))
        .drop("_pid", "_pos", "_start", "_off")
    )
