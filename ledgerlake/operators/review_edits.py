"""Reviewer actions from the request log, applied in bulk: item edits,
item removals, batch review and delete commands, and posting reviewed
batches into the ledger.  Recurring-definition merges live here too, as
they share the same request handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, periods
from ..functions.text import strip_ws
from . import history as H
from . import requests as Q

ITEM_COLUMNS = (
    "batch_id", "transaction_id", "ledger_id", "pred_category", "pred_subcategory", "pred_type", "pred_confidence",
    "pred_source", "category", "subcategory", "type", "amount", "cadence", "divide_by", "shared_expense",
    "share_ratio",
)


def distinct_items(items: DataFrame) -> DataFrame:
    return items.dropDuplicates(["batch_id", "transaction_id"])


def edits_without_item(items: DataFrame, log: DataFrame) -> DataFrame:
    """Item edits whose batch doesn't hold their transaction, later repeats included."""
    edits = Q.requests(log, ["item.update"]).select(
        "request_id", "seq", "ledger_id", "sent_at", "batch_id", F.col("target_id").alias("transaction_id")
    )
    return edits.join(items.select("batch_id", "transaction_id"), ["batch_id", "transaction_id"], "left_anti").select(*edits.columns)


def item_edits(items: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items after the edits, rejected edits).  The greatest-seq edit per
    item replaces its labels, cadence, divisor, shared flag, ratio and
    amount; batch status is not checked."""
    wins = H.winning_requests(log, "item.update", ("batch_id", "target_id"))
    cur = distinct_items(items)
    keys = cur.select("batch_id", F.col("transaction_id").alias("target_id")).withColumn("_found", F.lit(True))
    judged = wins.join(keys, ["batch_id", "target_id"], "left")
    fits = Q.has_fitting_numbers()
    rejected = judged.where(F.col("_found").isNull() | ~fits).select("request_id", "batch_id", "target_id", "ledger_id")
    ok = judged.where(F.col("_found") & fits).select(
        "batch_id", F.col("target_id").alias("transaction_id"),
        strip_ws(F.coalesce(Q.field("category"), F.lit(""))).alias("e_category"),
        strip_ws(F.coalesce(Q.field("subcategory"), F.lit(""))).alias("e_subcategory"),
        strip_ws(F.coalesce(Q.field("type"), F.lit(""))).alias("e_type"),
        F.when(Q.field("amount").isNotNull(), Q.money_of(Q.number("amount"))).alias("e_amount"),
        Q.cadence().alias("e_cadence"), Q.divisor(at_least_one=False).alias("e_divide_by"),
        Q.shared_flag().alias("e_shared_expense"), Q.ratio().alias("e_share_ratio"),
        F.lit(True).alias("_edited"),
    )
    out = cur.join(ok, ["batch_id", "transaction_id"], "left")
    edited = F.coalesce(F.col("_edited"), F.lit(False))

    def pick(c):
        return F.when(edited, F.col(f"e_{c}")).otherwise(F.col(c)).alias(c)

    return out.select(
        "batch_id", "transaction_id", "ledger_id", "pred_category", "pred_subcategory", "pred_type",
        "pred_confidence", "pred_source", pick("category"), pick("subcategory"), pick("type"),
        F.when(edited, F.col("e_amount")).otherwise(F.col("amount")).cast(money.MONEY).alias("amount"),
        pick("cadence"), F.when(edited, F.col("e_divide_by")).otherwise(F.col("divide_by")).cast("int").alias("divide_by"),
        pick("shared_expense"),
        F.when(edited, F.col("e_share_ratio")).otherwise(F.col("share_ratio")).cast(money.RATIO).alias("share_ratio"),
    ), rejected


def item_removals(items: DataFrame, batches: DataFrame, exclusions: DataFrame, log: DataFrame):
    """(exclusions after, items after, batches after, rejected requests)."""
    reqs = Q.requests(log, ["item.delete"])
    cur = distinct_items(items)
    keys = cur.select("batch_id", F.col("transaction_id").alias("target_id"), F.col("ledger_id").alias("i_ledger"))
    first = reqs.groupBy("batch_id", "target_id").agg(
        F.min_by(F.struct("request_id", "sent_at", "seq", "ledger_id"), "seq").alias("r")
    )
    hits = first.join(keys, ["batch_id", "target_id"])
    removed = hits.select("batch_id", F.col("target_id").alias("transaction_id"), "i_ledger", "r.*")
    winners = reqs.join(removed.select("request_id").withColumn("_w", F.lit(True)), "request_id", "left")
    rejected = winners.where(F.col("_w").isNull()).select("request_id", "batch_id", "target_id", "ledger_id")
    per_txn = removed.groupBy("transaction_id").agg(
        F.min_by(F.struct(F.col("i_ledger").alias("ledger_id"), F.col("sent_at").alias("excluded_at")), "seq").alias("x")
    )
    new_ex = per_txn.join(exclusions.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "x.ledger_id", "x.excluded_at", F.lit("user_deleted").alias("reason")
    )
    ex_after = exclusions.select("transaction_id", "ledger_id", "excluded_at", "reason").unionByName(new_ex)
    items_after = cur.join(removed.select("batch_id", "transaction_id"), ["batch_id", "transaction_id"], "left_anti")
    drops = removed.groupBy(F.col("batch_id").alias("id")).agg(F.count(F.lit(1)).alias("_drop"))
    batches_after = batches.join(drops, "id", "left").withColumn(
        "row_count", F.greatest(F.lit(0), F.col("row_count") - F.coalesce("_drop", F.lit(0))).cast("int")
    ).drop("_drop")
    return ex_after, items_after, batches_after, rejected


def batch_commands(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Review and delete commands applied in seq order per batch: review
    moves pending to reviewed; delete removes a pending or reviewed batch;
    complete batches refuse both; missing or deleted batches are
    not_found."""
    reqs = Q.requests(log, ["batch.review", "batch.delete"])
    cur = batches.select(F.col("id").alias("batch_id"), F.col("status").alias("s0"))
    j = reqs.join(cur, "batch_id", "left")
    is_delete = F.col("action") == "batch.delete"
    live = F.col("s0").isin("pending", "reviewed")
    whole = Window.partitionBy("batch_id")
    before = Window.partitionBy("batch_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("_first_delete", F.min(F.when(is_delete & live, F.col("seq"))).over(whole))
    j = j.withColumn("_reviews_before", F.coalesce(F.sum(F.when(~is_delete, 1)).over(before), F.lit(0)))
    deleted_before = F.col("_first_delete").isNotNull() & (F.col("_first_delete") < F.col("seq"))
    result = (
        F.when(F.col("s0").isNull() | deleted_before, F.lit("not_found"))
        .when(F.col("s0") == "complete", F.lit("rejected_complete"))
        .when(is_delete, F.lit("applied"))
        .when((F.col("s0") == "reviewed") | (F.col("_reviews_before") > 0), F.lit("unchanged"))
        .otherwise(F.lit("applied"))
    )
    after = (
        F.when(F.col("s0").isNull() | deleted_before, F.lit(None).cast("string"))
        .when(F.col("s0") == "complete", F.lit("complete"))
        .when(is_delete, F.lit("deleted"))
        .otherwise(F.lit("reviewed"))
    )
    return j.select(
        "request_id", "seq", "batch_id", "action", result.alias("result"), after.alias("status_after"), "ledger_id"
    )


def batches_after_commands(batches: DataFrame, items: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(batches, items) once the commands' final states are applied."""
    final = commands.where(F.col("status_after").isNotNull()).groupBy("batch_id").agg(
        F.max_by("status_after", "seq").alias("_final")
    )
    b = batches.join(final.withColumnRenamed("batch_id", "id"), "id", "left")
    b = b.where(F.coalesce(F.col("_final"), F.lit("")) != "deleted").withColumn(
        "status", F.coalesce("_final", "status")
    ).drop("_final")
    gone = final.where(F.col("_final") == "deleted").select("batch_id")
    return b, items.join(gone, "batch_id", "left_anti")


def completion_rows(batches: DataFrame, items: DataFrame, txns: DataFrame, zone: str) -> DataFrame:
    """One ledger row per item of a reviewed batch whose transaction is
    stored (ids left to the caller)."""
    reviewed = batches.where(F.col("status") == "reviewed").select(F.col("id").alias("batch_id"))
    its = distinct_items(items).join(reviewed, "batch_id", "left_semi")
    t = txns.select(
        F.col("id").alias("transaction_id"), F.col("date").alias("t_date"), F.col("raw_entry").alias("t_raw"),
        F.col("merchant").alias("t_merchant"), F.col("vpa").alias("t_vpa"), F.col("upi_ref").alias("t_ref"),
        F.col("amount").alias("t_amount"),
    )
    j = its.join(t, "transaction_id")

    def label(edit, pred):
        e = strip_ws(F.col(edit))
        return F.when(F.coalesce(e, F.lit("")) != "", e).otherwise(F.col(pred))

    day = F.to_date(F.from_utc_timestamp("t_date", zone))
    rows = j.select(
        "batch_id", "transaction_id", "ledger_id",
        day.alias("entry_date"),
        F.coalesce("t_raw", "t_merchant", F.lit("")).alias("entry_text"),
        label("category", "pred_category").alias("category"),
        label("subcategory", "pred_subcategory").alias("sub_category"),
        label("type", "pred_type").alias("spend_type"),
        F.coalesce("amount", "t_amount").cast(money.MONEY).alias("amount"),
        F.col("t_merchant").alias("merchant"), F.col("t_vpa").alias("vpa"), F.col("t_ref").alias("upi_ref"),
        periods.month_label(day).alias("time_period"),
        F.coalesce("cadence", F.lit("O")).alias("cadence"),
        F.coalesce("divide_by", F.lit(1)).cast("int").alias("divide_by"),
        F.coalesce("shared_expense", F.lit("N")).alias("shared_expense"),
        F.coalesce("share_ratio", F.lit(1).cast(money.RATIO)).cast(money.RATIO).alias("share_ratio"),
    )
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    return rows.select(
        "batch_id", "transaction_id", "ledger_id", "entry_date", "entry_text", "category", "sub_category",
        "spend_type", "amount", "merchant", "vpa", "upi_ref", "time_period", "cadence", "divide_by",
        m.alias("monthly_amount"), "shared_expense", "share_ratio", f.alias("final_amount"),
        F.lit(False).alias("exclude_from_training"),
    )


# ---------------------------------------------------------------------------
# Recurring definitions
# ---------------------------------------------------------------------------

RECURRING_ACTIONS = ("recurring.create", "recurring.replace", "recurring.delete")


def recurring_changes(defs: DataFrame, log: DataFrame) -> DataFrame:
    """Each create, replace or delete request with its result, applied in
    seq order per target."""
    reqs = Q.requests(log, RECURRING_ACTIONS)
    checked = H.validate_entries(log).select(
        "request_id", "valid", "entry_text", "amount", "merchant", "category", "sub_category", "spend_type",
        "cadence", "divide_by", "shared_expense", "share_ratio", "active",
    )
    cur = defs.select(
        F.col("id").alias("target_id"), F.col("ledger_id").alias("d_ledger"), "last_generated", "created_at"
    )
    j = reqs.join(checked, "request_id", "left").join(cur, "target_id", "left")
    is_create = F.col("action") == "recurring.create"
    is_delete = F.col("action") == "recurring.delete"
    exists = F.col("d_ledger").isNotNull() & (F.col("d_ledger") == F.col("ledger_id"))
    deletes = j.where(is_delete & exists).groupBy("target_id").agg(F.min("seq").alias("_first_delete"))
    j = j.join(deletes, "target_id", "left")
    gone = ~is_create & F.col("_first_delete").isNotNull() & (F.col("_first_delete") < F.col("seq"))
    result = (
        F.when(is_create, F.when(F.col("valid"), F.lit("inserted")).otherwise(F.lit("invalid")))
        .when(~exists | gone, F.lit("not_found"))
        .when(is_delete, F.lit("deleted"))
        .when(F.col("valid"), F.lit("replaced"))
        .otherwise(F.lit("invalid"))
    )
    j = j.withColumn("result", result)
    shown = F.col("result").isin("inserted", "replaced")

    def show(c):
        return F.when(shown, F.col(c))

    return j.select(
        "request_id", "action", "target_id", "result",
        show("entry_text").alias("entry_text"), show("amount").alias("amount"), show("cadence").alias("cadence"),
        show("divide_by").alias("divide_by"), show("shared_expense").alias("shared_expense"),
        show("share_ratio").alias("share_ratio"), show("active").alias("active"),
        F.when(F.col("result") == "replaced", F.col("last_generated")).alias("last_generated"),
        "ledger_id", "seq", "merchant", "category", "sub_category", "spend_type", "created_at", "sent_at",
    )


def merged_definitions(defs: DataFrame, changes: DataFrame, base_id: int) -> DataFrame:
    """The definitions after the changes; inserts get ids after ``base_id``."""
    from .ingest import with_new_ids

    cols = list(defs.columns)
    deleted = changes.where(F.col("result") == "deleted").select(F.col("target_id").alias("id"))
    last_replace = changes.where(F.col("result") == "replaced").groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct(*[c for c in ("entry_text", "merchant", "amount", "category", "sub_category", "spend_type",
                                        "cadence", "divide_by", "shared_expense", "share_ratio", "active")]),
                 "seq").alias("n")
    )
    kept = defs.join(deleted, "id", "left_anti").join(last_replace, "id", "left")
    replaced_cols = []
    for c in cols:
        if c in ("entry_text", "merchant", "amount", "category", "sub_category", "spend_type", "cadence",
                 "divide_by", "shared_expense", "share_ratio", "active"):
            replaced_cols.append(F.when(F.col("n").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(c)).alias(c))
        else:
            replaced_cols.append(F.col(c))
    kept = kept.select(*replaced_cols)
    inserts = changes.where(F.col("result") == "inserted")
    inserts = with_new_ids(inserts, base_id, ["seq", "request_id"]).select(
        "id", "ledger_id", "entry_text", "merchant", "amount", "category", "sub_category", "spend_type", "cadence",
        "divide_by", "shared_expense", "share_ratio", "active", F.lit(None).cast("date").alias("last_generated"),
        F.col("sent_at").alias("created_at"),
    )
    return kept.unionByName(inserts.select(*cols))


def as_of_ts(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())
