"""Review workflow: pending transactions, review batches and their items,
labeled history for training, and prediction accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money
from ..functions import text as T
from . import categorize as C
from .ordinal import ordinal_within

BATCH_SIZE = 25


def pending_transactions(txns: DataFrame, items: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Transactions in no review batch (any status) and not excluded."""
    batched = items.select(F.col("transaction_id").alias("id"))
    excluded = exclusions.select(F.col("transaction_id").alias("id"))
    return (
        txns.join(batched, "id", "left_anti")
        .join(excluded, "id", "left_anti")
        .select(
            "id", "ledger_id", "date",
            F.coalesce("raw_entry", F.lit("")).alias("entry_raw"),
            "amount", F.col("merchant").alias("db_merchant"), "vpa", "upi_ref",
        )
    )


def item_defaults() -> dict:
    """Editable fields of a new item: one-time, undivided, not shared."""
    return {
        "cadence": F.lit("O"),
        "divide_by": F.lit(1).cast("int"),
        "shared_expense": F.lit("N"),
        "share_ratio": F.lit(1).cast(money.RATIO),
    }


def assign_review_batches(scored: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut categorized pending rows into batches of ``batch_size`` per
    ledger in (date, id) order; items carry the prediction as both fixed
    and editable labels."""
    numbered = ordinal_within(scored, ["ledger_id"], [F.col("date").asc_nulls_last(), "id"], name="position")
    return numbered.select(
        F.col("id").alias("transaction_id"),
        "ledger_id",
        (F.floor((F.col("position") - 1) / batch_size) + 1).cast("int").alias("batch_seq"),
        "position",
        "pred_category", "pred_subcategory", "pred_type",
        F.round("confidence", 4).alias("pred_confidence"),
        F.col("prediction_source").alias("pred_source"),
        F.col("pred_category").alias("category"),
        F.col("pred_subcategory").alias("subcategory"),
        F.col("pred_type").alias("type"),
        *[v.alias(k) for k, v in item_defaults().items()],
    )


def score_pending(pending: DataFrame, rules: C.RuleSet, memory=None, model=None) -> DataFrame:
    return C.categorize(
        pending, rules, memory=memory, model=model, raw_col="entry_raw", vpa_col="vpa",
        keep=("id", "ledger_id", "date"),
    )


def new_batches(assigned: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per new batch: size and date range."""
    return (
        assigned.join(dates, "transaction_id")
        .groupBy("ledger_id", "batch_seq")
        .agg(
            F.count(F.lit(1)).cast("int").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("status", F.lit("pending"))
    )


def batch_detail(items: DataFrame, txns: DataFrame) -> DataFrame:
    """Items with their transactions, override amount and field defaults."""
    t = txns.select(
        F.col("id").alias("transaction_id"), "date", F.col("raw_entry").alias("entry_raw"), "merchant",
        "vpa", "upi_ref", F.col("amount").alias("_txn_amount"),
    )
    joined = items.join(t, "transaction_id")
    w = Window.partitionBy("batch_id").orderBy(F.col("date").asc_nulls_last(), "transaction_id")
    return joined.select(
        "batch_id", "transaction_id", "ledger_id", "date", "entry_raw", "merchant", "vpa", "upi_ref",
        F.coalesce("amount", "_txn_amount").cast(money.MONEY).alias("amount"),
        "pred_category", "pred_subcategory", "pred_type", "pred_confidence", "pred_source",
        "category", "subcategory", "type",
        F.coalesce("cadence", F.lit("O")).alias("cadence"),
        F.coalesce("divide_by", F.lit(1)).cast("int").alias("divide_by"),
        F.coalesce("shared_expense", F.lit("N")).alias("shared_expense"),
        F.coalesce("share_ratio", F.lit(1).cast(money.RATIO)).cast(money.RATIO).alias("share_ratio"),
        F.row_number().over(w).cast("int").alias("ordinal"),
    )


def review_queue(batches: DataFrame, include_complete: bool = False) -> DataFrame:
    rows = batches if include_complete else batches.where(F.col("status") != "complete")
    ranked = ordinal_within(rows, ["ledger_id"], [F.col("created_at").desc(), F.col("id").desc()], name="position")
    return ranked.select("id", "ledger_id", "row_count", "status", "created_at", "completed_at", "position")


def scan_labeled_history(ledger: DataFrame) -> DataFrame:
    """Trainable ledger rows under the categorizer's column names."""
    def s(c):
        return T.strip_ws(F.coalesce(F.col(c), F.lit("")))

    return ledger.where(~F.coalesce(F.col("exclude_from_training"), F.lit(False))).select(
        "id", "ledger_id", F.col("entry_date").alias("date"),
        F.coalesce("entry_text", F.lit("")).alias("entry_raw"),
        "amount",
        s("category").alias("final_category"),
        s("sub_category").alias("final_subcategory"),
        s("spend_type").alias("final_type"),
        "created_at",
        s("merchant").alias("db_merchant"),
        s("vpa").alias("vpa"),
        s("upi_ref").alias("upi_ref"),
    )


def evaluate_accuracy(items: DataFrame, batches: DataFrame) -> DataFrame:
    """Share of items of completed batches whose three predicted labels all
    equal the reviewed ones (stripped, case-folded), overall (source NULL)
    and per prediction source."""
    done = batches.where(F.col("status") == "complete").select(F.col("id").alias("batch_id"))
    return label_accuracy(items.join(done, "batch_id", "left_semi"), ("category", "subcategory", "type"), "pred_source")


def label_accuracy(rows: DataFrame, labels: Sequence[str], source: str) -> DataFrame:
    """Accuracy overall (source NULL) and per value of ``source``.

    ``labels`` name the true category, subcategory and type; rows that lack one of them don't count.
    """
    def norm(c):
        return F.lower(T.strip_ws(F.col(c)))

    pairs = list(zip(labels, ("pred_category", "pred_subcategory", "pred_type"), strict=True))
    counted = rows
    for label in labels:
        counted = counted.where(~T.is_blank(label))
    correct = None
    for t, p in pairs:
        eq = F.coalesce(norm(t) == norm(p), F.lit(False))
        correct = eq if correct is None else correct & eq
    scored = counted.select(F.col(source).alias("source"), correct.cast("int").alias("ok"))
    per_source = scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("ok").cast("double").alias("accuracy")
    )
    overall = scored.agg(
        F.lit(None).cast("string").alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("ok").cast("double").alias("accuracy"),
    )
    return per_source.where(F.col("source").isNotNull()).unionByName(overall)
