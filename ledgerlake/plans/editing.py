"""Jobs that apply the request log to the stored tables.

Each job computes its result from the tables as they are, writes the
changed tables to a store (appends, or a new snapshot where rows change or
go), and returns the result.  Called with only a session and a folder, the
store is a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import review_edits as RE
from ..operators import shared as S
from ..operators import shared_edits as SE
from ..operators.ingest import with_new_ids
from ..session import scratch_path
from ..sources.store import TableStore
from ..sources.tables import read_table
from . import defaults
from .posting import post_once


def _store(spark: SparkSession, folder: str, root: str | None) -> TableStore:
    return TableStore(spark, folder, root or scratch_path(spark, "edit-store"))


def _materialize(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ts(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def append_ledger_rows(store: TableStore, rows: DataFrame, order: list, as_of: dt.datetime,
                       scope: dt.date) -> DataFrame:
    """Append ledger rows with new ids, then mirrors of the shared ones."""
    with_ids = _materialize(with_new_ids(rows, store.max_id("ledger_entries"), order), "ledger-rows")
    filled = with_ids
    for c, t in (("vpa", "string"), ("upi_ref", "string"), ("merchant", "string")):
        if c not in filled.columns:
            filled = filled.withColumn(c, F.lit(None).cast(t))
    filled = filled.withColumn("created_at", F.lit(as_of).cast("timestamp"))
    store.append("ledger_entries", filled)
    mirrors = S.new_mirrors(with_ids, scope, as_of)
    store.append("split_entries", with_new_ids(mirrors, store.max_id("split_entries"), ["history_id"]))
    return with_ids


# -- new entries ------------------------------------------------------------


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return H.validate_entries(read_table(spark, folder, "edit_requests")).select(*H.VALIDATED_COLUMNS)


def amortize_entries(spark: SparkSession, folder: str, root: str | None = None,
                     as_of: dt.datetime = defaults.AS_OF, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    store = _store(spark, folder, root)
    rows = _materialize(H.amortize_entries(H.validate_entries(store.read("edit_requests"))), "amortized")
    append_ledger_rows(store, rows, ["request_id", "k"], as_of, scope)
    return rows


# -- review -------------------------------------------------------------------


def apply_item_edits(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    items, _ = RE.item_edits(store.read("review_items"), store.read("edit_requests"))
    items = _materialize(items, "items")
    store.replace("review_items", items)
    return items


def rejected_item_edits(spark: SparkSession, folder: str) -> DataFrame:
    return RE.edits_without_item(read_table(spark, folder, "review_items"), read_table(spark, folder, "edit_requests"))


def exclude_items(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    ex, items, batches, _ = RE.item_removals(
        store.read("review_items"), store.read("review_batches"), store.read("txn_exclusions"),
        store.read("edit_requests"),
    )
    ex, items, batches = _materialize(ex, "exclusions"), _materialize(items, "items"), _materialize(batches, "batches")
    store.replace("review_items", items)
    store.replace("review_batches", batches)
    store.replace("txn_exclusions", ex)
    return ex


def transition_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    batches, items = store.read("review_batches"), store.read("review_items")
    commands = _materialize(RE.batch_commands(batches, store.read("edit_requests")), "commands")
    new_batches, new_items = RE.batches_after_commands(batches, items, commands)
    new_items = _materialize(new_items, "items")
    new_batches = _materialize(new_batches, "batches")
    store.replace("review_items", new_items)
    store.replace("review_batches", new_batches)
    return commands.drop("ledger_id")


def complete_into(store: TableStore, as_of: dt.datetime, zone: str, scope: dt.date) -> DataFrame:
    """Post reviewed batches: ledger rows and mirrors first, the batch status
    last.  Every item is posted once, also if the job is stopped and run again."""
    batches = store.read("review_batches")
    rows = RE.completion_rows(batches, store.read("review_items"), store.read("bank_txns"), zone)
    rows = _materialize(rows, "completion")
    post_once(store, rows, "review_item", ["batch_id", "transaction_id"], as_of, scope)
    reviewed = batches.where(F.col("status") == "reviewed").select("id").withColumn("_done", F.lit(True))
    marked = batches.join(reviewed, "id", "left").withColumn(
        "status", F.when(F.col("_done"), F.lit("complete")).otherwise(F.col("status"))
    ).withColumn(
        "completed_at", F.when(F.col("_done"), F.lit(as_of).cast("timestamp")).otherwise(F.col("completed_at"))
    ).drop("_done")
    store.replace("review_batches", _materialize(marked, "batches"))
    return rows


def complete_batches(spark: SparkSession, folder: str, root: str | None = None, as_of: dt.datetime = defaults.AS_OF,
                     zone: str = defaults.BANK_ZONE, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    return complete_into(_store(spark, folder, root), as_of, zone, scope)


# -- ledger edits ---------------------------------------------------------------


def apply_history_edits(spark: SparkSession, folder: str, root: str | None = None,
                        as_of: dt.datetime = defaults.AS_OF, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    """Rewrite the ledger with the edits, re-spread annual edits, and bring
    the shared mirrors in step."""
    store = _store(spark, folder, root)
    ledger, log, split = store.read("ledger_entries"), store.read("edit_requests"), store.read("split_entries")
    edited, _ = H.history_edits(ledger, log)
    edited = _materialize(edited, "edited")
    changes, _ = H.reamortize_entries(ledger, log)
    changes = _materialize(changes, "reamortized")
    added = _materialize(H.reamortized_rows(ledger, log), "reamortized-rows")
    mirror_changes = _materialize(SE.sync_shared(edited, split, scope), "mirror-changes")
    removed_ids = changes.where(F.col("change") == "removed").select(F.col("removed_id").alias("id")).distinct()
    cols = list(ledger.columns)
    new_ledger = (
        ledger.join(edited.select("id").withColumn("_e", F.lit(True)), "id", "left").where(F.col("_e").isNull())
        .drop("_e").unionByName(edited.select(*cols))
        .join(removed_ids, "id", "left_anti")
    )
    store.replace("ledger_entries", _materialize(new_ledger, "ledger"))
    append_ledger_rows(store, added, ["target_id", "k"], as_of, scope)
    _write_mirror_sync(store, mirror_changes, removed_ids, as_of)
    return edited.select(*H.LEDGER_COLUMNS)


def _write_mirror_sync(store: TableStore, changes: DataFrame, removed_ledger_ids: DataFrame, as_of: dt.datetime) -> None:
    split = store.read("split_entries")
    kept = split.join(removed_ledger_ids.withColumnRenamed("id", "history_id"), "history_id", "left_anti").select(*split.columns)
    inserted = with_new_ids(SE.inserted_mirrors(changes, as_of), store.max_id("split_entries"), ["history_id"])
    store.replace("split_entries", _materialize(SE.with_synced_mirrors(kept, changes).unionByName(inserted.select(*split.columns)), "split"))


def reamortize_entries(spark: SparkSession, folder: str) -> DataFrame:
    changes, _ = H.reamortize_entries(read_table(spark, folder, "ledger_entries"), read_table(spark, folder, "edit_requests"))
    return changes


def sync_shared(spark: SparkSession, folder: str, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    edited, _ = H.history_edits(read_table(spark, folder, "ledger_entries"), read_table(spark, folder, "edit_requests"))
    out = SE.sync_shared(edited, read_table(spark, folder, "split_entries"), scope)
    return out.select(
        "history_id", "ledger_id", "change", "paid_by", "amount", "monthly_amount", "share_ratio", "share_a",
        "share_b", "balance", "settled",
    )


def delete_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    ledger, split = store.read("ledger_entries"), store.read("split_entries")
    removed = _materialize(H.delete_history(ledger, split, store.read("edit_requests")), "removed")
    gone_l = removed.where(F.col("source") == "ledger_entries").select("id")
    gone_s = removed.where(F.col("source") == "split_entries").select("id")
    store.replace("ledger_entries", _materialize(ledger.join(gone_l, "id", "left_anti"), "ledger"))
    store.replace("split_entries", _materialize(split.join(gone_s, "id", "left_anti"), "split"))
    return removed


def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.conform_history(read_table(spark, folder, "ledger_entries"))


# -- shared ledger ----------------------------------------------------------------


def backfill_shared(spark: SparkSession, folder: str, root: str | None = None,
                    as_of: dt.datetime = defaults.AS_OF, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    store = _store(spark, folder, root)
    split = store.read("split_entries")
    added, repaired = SE.backfill_changes(store.read("ledger_entries"), split, scope)
    added, repaired = _materialize(added, "added"), _materialize(repaired, "repaired")
    cols = list(split.columns)
    fixed = repaired.select("id", "monthly_amount", "share_a", "share_b", "balance")
    others = split.join(fixed.select("id"), "id", "left_anti")
    patched = split.join(fixed, "id").select(*[fixed[c] if c in ("monthly_amount", "share_a", "share_b", "balance")
                                               else split[c] for c in cols])
    new_rows = added.select(
        "history_id", "ledger_id", "paid_by", F.lit(S.PARTY_B).alias("owed_by"), "amount", "monthly_amount",
        "share_ratio", "share_a", "share_b", "balance", "entry_date", "merchant", "category", "subcategory",
        "entry_text", F.lit(False).alias("settled"), F.lit(None).cast("timestamp").alias("settled_at"),
        F.lit(False).alias("is_manual"), F.lit(False).alias("is_payment"), F.lit(False).alias("is_ignored"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    new_rows = with_new_ids(new_rows, store.max_id("split_entries"), ["history_id"])
    store.replace("split_entries", _materialize(others.unionByName(patched.select(*cols)).unionByName(new_rows.select(*cols)), "split"))
    return added.select(*SE.CHANGE_COLUMNS).unionByName(repaired.select(*SE.CHANGE_COLUMNS))


def _append_split(store: TableStore, rows: DataFrame, order: list) -> None:
    cols = store.read("split_entries").columns
    with_ids = with_new_ids(rows, store.max_id("split_entries"), order)
    store.append("split_entries", with_ids.select(*cols))


def add_shared_entries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    accepted, _ = SE.add_shared_entries(store.read("edit_requests"))
    accepted = _materialize(accepted, "shared-entries")
    rows = SE.manual_rows(accepted)
    _append_split(store, rows, ["request_id", "entry_no"])
    return accepted.select(
        "request_id", "entry_no", "ledger_id", "entry_date", "paid_by", "owed_by", "amount", "share_ratio",
        "share_a", "share_b", "balance", "settled",
    )


def rejected_shared_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, rejected = SE.add_shared_entries(read_table(spark, folder, "edit_requests"))
    return rejected


def record_payments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    payments = _materialize(SE.record_payments(store.read("edit_requests")), "payments")
    _append_split(store, SE.payment_rows(payments), ["request_id"])
    return payments.select("request_id", "ledger_id", "valid", "reject_reason", "entry_date", "paid_by", "owed_by",
                           "amount", "balance")


def apply_shared_edits(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    split = store.read("split_entries")
    final, _ = SE.apply_shared_edits(split, store.read("edit_requests"))
    final = _materialize(final, "shared-final")
    store.replace("split_entries", _materialize(SE.with_shared_edits(split, final), "split"))
    return final


# -- recurring definitions ------------------------------------------------------------


def merge_recurring(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    store = _store(spark, folder, root)
    defs = store.read("recurring_defs")
    changes = _materialize(RE.recurring_changes(defs, store.read("edit_requests")), "recurring-changes")
    merged = RE.merged_definitions(defs, changes, store.max_id("recurring_defs"))
    store.replace("recurring_defs", _materialize(merged, "recurring"))
    return changes.select(
        "request_id", "action", "target_id", "result", "entry_text", "amount", "cadence", "divide_by",
        "shared_expense", "share_ratio", "active", "last_generated",
    )
