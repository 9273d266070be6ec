"""Posting rows to the ledger exactly once, also when a job is stopped and run again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import shared as S
from ..operators.ingest import with_new_ids
from ..session import scratch_path
from ..sources.store import TableStore


def post_once(store: TableStore, rows: DataFrame, kind: str, keys: Sequence[str], as_of: dt.datetime, scope: dt.date) -> DataFrame:
    """Append ``rows`` to the ledger, and mirrors of the shared ones; returns them with their ids.

    ``keys`` identify what a row was made from.  The ledger id of each is first recorded in the table ``<kind>_postings``.  A later run finds
    the same ids there and adds only the ledger rows and mirrors that are still missing, whatever its clock and the rows' texts.
    """
    keys, table = list(keys), f"{kind}_postings"
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    known = store.read_or_empty(table, ", ".join(f"{k} {types[k]}" for k in keys) + ", history_id long")
    base = max(store.max_id("ledger_entries"), known.agg(F.max("history_id")).first()[0] or 0)
    fresh = with_new_ids(rows.select(*keys).join(known, keys, "left_anti"), base, keys)
    store.append_new(table, fresh.select(*keys, F.col("id").alias("history_id")))

    path = scratch_path(store.spark, f"{kind}-rows")
    rows.join(store.read(table), keys).withColumnRenamed("history_id", "id").write.parquet(path)
    posted = store.spark.read.parquet(path)
    missing = posted.join(store.read("ledger_entries").select("id"), "id", "left_anti")
    for c in ("vpa", "upi_ref", "merchant"):
        if c not in missing.columns:
            missing = missing.withColumn(c, F.lit(None).cast("string"))
    store.append("ledger_entries", missing.withColumn("created_at", F.lit(as_of).cast("timestamp")))
    mirrors = S.new_mirrors(posted, scope, as_of).join(store.read("split_entries").select("history_id"), "history_id", "left_anti")
    store.append("split_entries", with_new_ids(mirrors, store.max_id("split_entries"), ["history_id"]))
    return posted
