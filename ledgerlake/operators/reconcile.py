"""Where every stored transaction is now: waiting, under review, or posted to the ledger as often as it should be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a transaction and its ledger row have in common: the reference, or the payee and the day if it has none.
_KEY = ("ledger_id", "upi_ref", "payee", "day")


def _keyed(rows: DataFrame, day, *keep) -> DataFrame:
    plain = F.col("upi_ref").isNull()
    return rows.select(*keep, "ledger_id", "upi_ref", F.when(plain, F.col("merchant")).alias("payee"), F.when(plain, day).alias("day"))


def reconcile_transactions(txns: DataFrame, items: DataFrame, batches: DataFrame, exclusions: DataFrame, ledger: DataFrame, zone: str) -> DataFrame:
    """id, ledger_id, state, batch_id, expected and found of every transaction.

    Of several batches that hold a transaction, a complete one counts, else a reviewed one, else any; the smallest id decides between equals.
    Transactions of complete batches are compared with the trainable ledger rows by
    how often their key occurs on either side, so equal payments of one day are told from repeated postings.
    """
    rank = F.when(F.col("status") == "complete", 0).when(F.col("status") == "reviewed", 1).otherwise(2)
    held = (
        items.select("transaction_id", "batch_id").join(batches.select(F.col("id").alias("batch_id"), rank.alias("rank")), "batch_id", "left")
        .groupBy(F.col("transaction_id").alias("id")).agg(F.min(F.when(F.col("rank").isNotNull(), F.struct("rank", "batch_id"))).alias("batch"), F.lit(True).alias("itemized"))
    )
    excluded = exclusions.select(F.col("transaction_id").alias("id"), F.lit(True).alias("excluded")).distinct()
    placed = txns.join(held, "id", "left").join(excluded, "id", "left")
    own_day = F.to_date(F.from_utc_timestamp("date", zone))
    placed = _keyed(placed, own_day, "id", "batch", "itemized", "excluded")
    complete = F.col("batch.rank") == 0
    posted = _keyed(ledger.where(~F.coalesce("exclude_from_training", F.lit(False))), F.col("entry_date"))
    counts = (
        placed.where(complete).select(*_KEY, F.lit(1).alias("e"), F.lit(0).alias("f")).union(posted.select(*_KEY, F.lit(0), F.lit(1)))
        .groupBy(*_KEY).agg(F.sum("e").alias("expected"), F.sum("f").alias("found")).where("expected > 0")
    )
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in _KEY]
    state = (
        F.when(F.col("batch.rank") == 1, "reviewed").when(F.col("batch.rank") == 2, "pending").when(~complete | F.col("batch").isNull(), F.when(
            F.col("itemized"), "stranded").when(F.col("excluded"), "excluded").otherwise("waiting"))
        .when(F.col("found") < F.col("expected"), "missing").when(F.col("found") > F.col("expected"), "repeated").otherwise("posted")
    )
    return placed.alias("p").join(counts.alias("c"), [*same, complete], "left").select(
        "id", F.col("p.ledger_id").alias("ledger_id"), state.alias("state"), F.col("batch.batch_id").alias("batch_id"), "expected", "found"
    )
