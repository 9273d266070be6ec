"""The nightly run: ingest new alert mail, categorize what is pending into
review batches, generate due recurring entries, and report per ledger.

Each step writes its tables before the next reads them.  A failure while
categorizing is logged and reported as zero new batches; it does not undo
the ingest that already ran.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import categorize as C
from ..operators import ingest as I
from ..session import scratch_path
from ..sources.store import TableStore
from . import defaults
from .ingesting import ingest_into
from .reviewing import categorize_into_batches
from .scheduling import generate_into

log = logging.getLogger(__name__)


def run_nightly(
    store: TableStore,
    as_of: dt.datetime = defaults.AS_OF,
    start: dt.datetime = defaults.INGEST_START,
    senders: Sequence[str] = defaults.ALERT_SENDERS,
    bank: str = defaults.BANK_NAME,
    zone: str = defaults.BANK_ZONE,
    scope: dt.date = defaults.SHARED_SCOPE_DATE,
) -> DataFrame:
    spark = store.spark
    results = ingest_into(store, senders, start, as_of, bank, zone)
    ingest = I.run_report(results).select("ledger_id", "processed", "skipped", "failed")
    try:
        batches = categorize_into_batches(store, C.RuleSet(store.read("keyword_rules")), as_of)
        batched = batches.groupBy("ledger_id").agg(
            F.sum("row_count").cast("bigint").alias("batched_rows"), F.count(F.lit(1)).alias("new_batches")
        )
    except Exception:
        log.exception("categorization failed; the ingest stands")
        batched = spark.createDataFrame([], "ledger_id BIGINT, batched_rows BIGINT, new_batches BIGINT")
    generated = generate_into(store, as_of.date(), scope).groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("recurring_rows")
    )
    ledgers = ingest.select("ledger_id").unionByName(batched.select("ledger_id")).unionByName(
        generated.select("ledger_id")
    ).distinct()
    out = ledgers.join(ingest, "ledger_id", "left").join(batched, "ledger_id", "left").join(generated, "ledger_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), zero).alias(c) for c in
              ("processed", "skipped", "failed", "batched_rows", "new_batches", "recurring_rows")}
    return out.select("ledger_id", *counts.values()).select(
        "*",
        F.when(F.col("failed") > 0, F.lit("partial_failure")).otherwise(F.lit("success")).alias("status"),
        ((F.col("processed") == 0) & (F.col("skipped") == 0)).alias("no_transactions"),
    )


def daily_run(spark: SparkSession, folder: str, root: str | None = None,
              as_of: dt.datetime = defaults.AS_OF, start: dt.datetime = defaults.INGEST_START) -> DataFrame:
    store = TableStore(spark, folder, root or scratch_path(spark, "nightly-store"))
    report = run_nightly(store, as_of, start)
    path = scratch_path(spark, "nightly-report")
    report.write.parquet(path)
    return spark.read.parquet(path)
