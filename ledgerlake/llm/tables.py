"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without running
    the work before it again, and every later read sees the same rows.
    """
    spark: SparkSession = df.sparkSession
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` with a number of its own for every row, and the name of that column.

    The numbers are written once, so that all later reads agree on them.
    """
    row = free_name(df.columns, "row_number")
    return written(df.withColumn(row, F.monotonically_increasing_id()), name), row
