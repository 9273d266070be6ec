"""Changes to the shared-expense ledger: mirrors of shared ledger rows
(backfill and sync), manual entries, payments, and partial edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money
from ..functions.text import strip_ws
from . import requests as Q
from .shared import PARTY_A, PARTY_B, mirror_values

CHANGE_COLUMNS = (
    "history_id", "ledger_id", "change", "paid_by", "amount", "monthly_amount", "share_ratio",
    "share_a", "share_b", "balance",
)


def backfill_changes(ledger: DataFrame, split: DataFrame, scope: dt.date) -> tuple[DataFrame, DataFrame]:
    """(added, repaired): mirrors to add for shared ledger rows since
    ``scope`` that have none, and repairs of mirrors whose monthly amount
    is NULL (shares from their own ratio, balance by their own payer)."""
    linked = split.where(F.col("history_id").isNotNull()).select(F.col("history_id").alias("id"))
    missing = (
        ledger.where((F.col("shared_expense") == "Y") & (F.col("entry_date") >= F.lit(scope)))
        .join(linked, "id", "left_anti")
        .withColumn("share_ratio", F.coalesce(F.col("share_ratio").cast(money.RATIO), F.lit(1).cast(money.RATIO)))
    )
    m = F.coalesce(F.col("monthly_amount"), F.col("amount")).cast(money.MONEY)
    share_a, share_b, balance = money.split_shares(m, F.col("share_ratio"), F.lit(PARTY_A))
    added = missing.select(
        F.col("id").alias("history_id"), "ledger_id", F.lit("added").alias("change"), F.lit(PARTY_A).alias("paid_by"),
        F.col("amount").cast(money.MONEY).alias("amount"), m.alias("monthly_amount"),
        F.col("share_ratio").cast(money.RATIO).alias("share_ratio"),
        share_a.alias("share_a"), share_b.alias("share_b"), balance.alias("balance"),
        "entry_date", "merchant", "category", F.col("sub_category").alias("subcategory"), "entry_text",
    )
    source = ledger.select(F.col("id").alias("history_id"), F.col("monthly_amount").alias("l_monthly"),
                           F.col("amount").alias("l_amount"))
    broken = split.where(F.col("history_id").isNotNull() & F.col("monthly_amount").isNull()).join(source, "history_id")
    rm = F.coalesce(F.col("l_monthly"), F.col("l_amount")).cast(money.MONEY)
    ra, rb, rbal = money.split_shares(rm, F.col("share_ratio"), F.col("paid_by"))
    repaired = broken.select(
        "history_id", "ledger_id", F.lit("repaired").alias("change"), "paid_by", "amount", rm.alias("monthly_amount"),
        "share_ratio", ra.alias("share_a"), rb.alias("share_b"), rbal.alias("balance"), "id",
    )
    return added, repaired


def backfill_shared(ledger: DataFrame, split: DataFrame, scope: dt.date) -> DataFrame:
    added, repaired = backfill_changes(ledger, split, scope)
    return added.select(*CHANGE_COLUMNS).unionByName(repaired.select(*CHANGE_COLUMNS))


def sync_shared(changed: DataFrame, split: DataFrame, scope: dt.date) -> DataFrame:
    """Mirror changes for edited ledger rows: upsert when shared and in
    scope (payer, debtor, settled and ignored kept), delete when no longer
    shared, otherwise nothing."""
    mirrors = split.where(F.col("history_id").isNotNull()).select(
        "history_id", F.col("id").alias("mirror_id"), F.col("paid_by").alias("m_paid_by"),
        F.col("owed_by").alias("m_owed_by"), F.col("settled").alias("m_settled"),
        F.col("settled_at").alias("m_settled_at"), F.col("is_ignored").alias("m_ignored"),
        *(F.col(c).alias(f"m_{c}") for c in ("amount", "monthly_amount", "share_ratio", "share_a", "share_b", "balance")),
    )
    rows = mirror_values(changed).drop("paid_by").join(
        changed.select(F.col("id").alias("history_id"), "shared_expense"), "history_id"
    )
    joined = rows.join(mirrors, "history_id", "left")
    upsert = (F.col("shared_expense") == "Y") & (F.col("entry_date") >= F.lit(scope))
    exists = F.col("mirror_id").isNotNull()
    change = (
        F.when(upsert & exists, F.lit("updated"))
        .when(upsert, F.lit("inserted"))
        .when((F.coalesce(F.col("shared_expense"), F.lit("")) != "Y") & exists, F.lit("deleted"))
        .otherwise(F.lit("none"))
    )
    paid_by = F.coalesce(F.col("m_paid_by"), F.lit(PARTY_A))
    share_a, share_b, balance = money.split_shares(F.col("monthly_amount"), F.col("share_ratio"), paid_by)
    live = F.col("change").isin("updated", "inserted")
    kept = F.col("change") == "none"
    out = joined.withColumn("change", change)

    def after(value, current):
        return F.when(live, value).when(kept & exists, current)

    return out.select(
        "history_id", "ledger_id", "change",
        after(paid_by, F.col("m_paid_by")).alias("paid_by"),
        after(F.col("amount"), F.col("m_amount")).alias("amount"),
        after(F.col("monthly_amount"), F.col("m_monthly_amount")).alias("monthly_amount"),
        after(F.col("share_ratio"), F.col("m_share_ratio")).alias("share_ratio"),
        after(share_a, F.col("m_share_a")).alias("share_a"),
        after(share_b, F.col("m_share_b")).alias("share_b"),
        after(balance, F.col("m_balance")).alias("balance"),
        after(F.coalesce(F.col("m_settled"), F.lit(False)), F.col("m_settled")).alias("settled"),
        # Values used to write the mirror table.
        "mirror_id", "m_owed_by", "m_settled_at", "m_ignored", "entry_date", "merchant", "category",
        "subcategory", "entry_text",
    )


def add_shared_entries(log: DataFrame, default_ratio: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """(accepted entries, rejected requests).  A request is an object or an
    array of objects; one invalid entry rejects the whole request."""
    reqs = Q.requests(log, ["shared.create"])
    entries = reqs.select(
        "request_id", "ledger_id", "seq", "sent_at",
        F.posexplode_outer(F.coalesce(Q.json_entries(), F.array(F.lit("{}")))).alias("pos", "e"),
    ).withColumn("entry_no", (F.col("pos") + 1).cast("int"))
    amount = F.coalesce(Q.number("monthly_amount", "e"), F.when(Q.field("monthly_amount", "e").isNull(), F.lit(0.0)))
    day = Q.iso_date("entry_date", "e")
    valid = day.isNotNull() & F.coalesce((amount > 0) & (amount < Q.AMOUNT_LIMIT), F.lit(False))
    r = Q.number("share_ratio", "e")
    r = F.least(F.lit(1.0), F.greatest(F.lit(0.01), F.coalesce(r, F.lit(default_ratio))))
    payer = strip_ws(Q.field("paid_by", "e"))
    debtor = strip_ws(Q.field("owed_by", "e"))
    judged = entries.select(
        "request_id", "entry_no", "ledger_id", "sent_at", day.alias("entry_date"),
        F.when(payer.isin(PARTY_A, PARTY_B), payer).otherwise(F.lit(PARTY_A)).alias("paid_by"),
        F.when(debtor.isin(PARTY_A, PARTY_B), debtor).otherwise(F.lit(PARTY_B)).alias("owed_by"),
        Q.money_of(amount).alias("amount"), r.cast(money.RATIO).alias("share_ratio"),
        Q.boolean("settled", False, "e").alias("settled"),
        Q.field("merchant", "e").alias("merchant"), Q.field("category", "e").alias("category"),
        Q.field("subcategory", "e").alias("subcategory"),
        valid.alias("valid"),
    )
    w = Window.partitionBy("request_id")
    judged = judged.withColumn("request_ok", F.min(F.col("valid").cast("int")).over(w) == 1)
    share_a, share_b, balance = money.split_shares(F.col("amount"), F.col("share_ratio"), F.col("paid_by"))
    accepted = judged.where("request_ok").select(
        "request_id", "entry_no", "ledger_id", "entry_date", "paid_by", "owed_by", "amount", "share_ratio",
        share_a.alias("share_a"), share_b.alias("share_b"), balance.alias("balance"), "settled",
        "merchant", "category", "subcategory", "sent_at",
    )
    rejected = judged.where(~F.col("request_ok")).groupBy("request_id", "ledger_id").agg(
        F.min(F.when(~F.col("valid"), F.col("entry_no"))).alias("first_bad_entry")
    )
    return accepted, rejected


def record_payments(log: DataFrame) -> DataFrame:
    """Settlement requests, validated; valid ones carry the payment row's
    values, rejected ones NULLs in their place."""
    reqs = Q.requests(log, ["shared.payment"])
    date_text = strip_ws(F.coalesce(Q.field("entry_date"), F.lit("")))
    day = Q.iso_date("entry_date")
    payer = strip_ws(Q.field("paid_by"))
    amount = F.coalesce(Q.number("amount"), F.when(Q.field("amount").isNull(), F.lit(0.0)))
    debtor_given = strip_ws(Q.field("owed_by"))
    other = F.when(payer == PARTY_A, F.lit(PARTY_B)).otherwise(F.lit(PARTY_A))
    debtor = F.when(debtor_given.isin(PARTY_A, PARTY_B), debtor_given).otherwise(other)
    reason = (
        F.when(date_text == "", F.lit("missing_date"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(~F.coalesce(payer.isin(PARTY_A, PARTY_B), F.lit(False)), F.lit("bad_payer"))
        .when(amount.isNull() | (amount <= 0) | (amount >= Q.AMOUNT_LIMIT), F.lit("bad_amount"))
        .when(debtor == payer, F.lit("same_party"))
    )
    valid = reason.isNull()
    return reqs.select(
        "request_id", "ledger_id", valid.alias("valid"), reason.alias("reject_reason"),
        F.when(valid, day).alias("entry_date"), F.when(valid, payer).alias("paid_by"), F.when(valid, debtor).alias("owed_by"),
        F.when(valid, Q.money_of(amount)).alias("amount"), F.when(valid, Q.money_of(amount)).alias("balance"),
        F.when(valid, F.coalesce(Q.optional_text("note"), F.lit("Payment"))).alias("entry_text"),
        "sent_at",
    )


def payment_rows(payments: DataFrame) -> DataFrame:
    """split_entries rows (without id) for valid payments."""
    zero = F.lit(0).cast(money.MONEY)
    return payments.where("valid").select(
        "request_id", "ledger_id", F.lit(None).cast("bigint").alias("history_id"), "paid_by", "owed_by", "amount",
        F.col("amount").alias("monthly_amount"), F.lit(1).cast(money.RATIO).alias("share_ratio"),
        zero.alias("share_a"), zero.alias("share_b"), F.col("amount").alias("balance"), "entry_date",
        F.lit("Payment").alias("merchant"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("subcategory"), "entry_text", F.lit(False).alias("settled"),
        F.lit(None).cast("timestamp").alias("settled_at"), F.lit(True).alias("is_manual"),
        F.lit(True).alias("is_payment"), F.lit(False).alias("is_ignored"), F.col("sent_at").alias("created_at"),
    )


EDIT_KEYS = ("paid_by", "owed_by", "share_ratio", "settled", "is_ignored")


def apply_shared_edits(split: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final state of touched rows, rejected requests).

    Requests run per target in seq order.  Each field ends at the value of
    the last applied update that set it; settled_at follows the last
    false-to-true change of ``settled``."""
    reqs = Q.requests(log, ["shared.update", "shared.delete"])
    target = split.select(
        F.col("id").alias("target_id"), F.col("ledger_id").alias("t_ledger"), "paid_by", "owed_by", "share_ratio",
        "monthly_amount", "settled", "settled_at", "is_ignored",
    )
    j = reqs.join(target, (reqs["target_id"] == target["target_id"]) & (reqs["ledger_id"] == target["t_ledger"]), "left").drop(target["target_id"])
    exists = F.col("t_ledger").isNotNull()
    upd = F.col("action") == "shared.update"
    payer = strip_ws(Q.field("paid_by"))
    debtor = strip_ws(Q.field("owed_by"))
    r = Q.number("share_ratio")
    any_key = None
    for k in EDIT_KEYS:
        any_key = Q.has_key(k) if any_key is None else any_key | Q.has_key(k)
    bad = (
        (Q.has_key("paid_by") & ~F.coalesce(payer.isin(PARTY_A, PARTY_B), F.lit(False)))
        | (Q.has_key("owed_by") & ~F.coalesce(debtor.isin(PARTY_A, PARTY_B), F.lit(False)))
        | (Q.has_key("share_ratio") & ~F.coalesce((r > 0) & (r <= 1), F.lit(False)))
    )
    w_all = Window.partitionBy("target_id").orderBy("seq")
    j = j.withColumn("_is_delete", (F.col("action") == "shared.delete") & exists)
    first_delete = F.min(F.when(F.col("_is_delete"), F.col("seq"))).over(Window.partitionBy("target_id"))
    j = j.withColumn("_first_delete", first_delete)
    gone_before = F.col("_first_delete").isNotNull() & (F.col("_first_delete") < F.col("seq"))
    reason = (
        F.when(~exists, F.lit("not_found"))
        .when(gone_before, F.lit("deleted"))
        .when(upd & ~any_key, F.lit("no_fields"))
        .when(upd & bad, F.lit("invalid"))
    )
    j = j.withColumn("_reason", reason)
    rejected = j.where(F.col("_reason").isNotNull()).select("request_id", "target_id", "ledger_id", "action", F.col("_reason").alias("reason"))
    ok = j.where(F.col("_reason").isNull())

    def set_value(k, value):
        return F.when(upd & Q.has_key(k), value)

    ok = ok.select(
        "*",
        set_value("paid_by", payer).alias("v_paid_by"),
        set_value("owed_by", debtor).alias("v_owed_by"),
        set_value("share_ratio", r.cast(money.RATIO)).alias("v_ratio"),
        set_value("settled", Q.boolean("settled")).alias("v_settled"),
        set_value("is_ignored", Q.boolean("is_ignored")).alias("v_ignored"),
    )
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = ok.withColumn("s_now", F.coalesce(F.last("v_settled", ignorenulls=True).over(w), F.col("settled")))
    ok = ok.withColumn("s_prev", F.coalesce(F.lag("s_now").over(w_all), F.col("settled")))
    ok = ok.withColumn("rise_at", F.when(~F.col("s_prev") & F.col("s_now"), F.col("sent_at")))
    final = ok.groupBy("target_id").agg(
        F.first("t_ledger").alias("ledger_id"),
        F.max("_is_delete").alias("deleted"),
        F.coalesce(F.max_by("v_paid_by", F.when(F.col("v_paid_by").isNotNull(), F.col("seq"))), F.first("paid_by")).alias("paid_by"),
        F.coalesce(F.max_by("v_owed_by", F.when(F.col("v_owed_by").isNotNull(), F.col("seq"))), F.first("owed_by")).alias("owed_by"),
        F.coalesce(F.max_by("v_ratio", F.when(F.col("v_ratio").isNotNull(), F.col("seq"))), F.first("share_ratio")).alias("share_ratio"),
        F.max_by("s_now", "seq").alias("settled"),
        F.max_by("rise_at", F.when(F.col("rise_at").isNotNull(), F.col("seq"))).alias("last_rise"),
        F.first("settled_at").alias("old_settled_at"),
        F.coalesce(F.max_by("v_ignored", F.when(F.col("v_ignored").isNotNull(), F.col("seq"))), F.first("is_ignored")).alias("is_ignored"),
        F.first("monthly_amount").alias("monthly_amount"),
    )
    m = F.coalesce(F.col("monthly_amount"), F.lit(0).cast(money.MONEY))
    share_a, share_b, balance = money.split_shares(m, F.col("share_ratio"), F.col("paid_by"))
    settled_at = F.when(~F.col("settled"), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(F.col("last_rise"), F.col("old_settled_at"))
    )
    out = final.select(
        F.col("target_id").alias("id"), "ledger_id", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        "paid_by", "owed_by", "share_ratio", share_a.alias("share_a"), share_b.alias("share_b"),
        balance.alias("balance"), "settled", settled_at.alias("settled_at"), "is_ignored",
    )
    return out, rejected


# -- the table after such changes ---------------------------------------------


def _patched(split: DataFrame, new: DataFrame) -> DataFrame:
    """``split`` with the columns of ``new`` replaced in the rows that ``new`` names by id."""
    renamed = new.select("id", *(F.col(c).alias(f"new_{c}") for c in new.columns if c != "id"))
    touched = split.join(renamed, "id").select(*(F.col(f"new_{c}" if f"new_{c}" in renamed.columns else c).alias(c) for c in split.columns))
    return split.join(new.select("id"), "id", "left_anti").select(*split.columns).unionByName(touched)


EDITED_COLUMNS = ("paid_by", "owed_by", "share_ratio", "share_a", "share_b", "balance", "settled", "settled_at", "is_ignored")


def with_shared_edits(split: DataFrame, final: DataFrame) -> DataFrame:
    """The table after ``apply_shared_edits`` gave the ``final`` state of the rows it touched."""
    kept = split.join(final.where("deleted").select("id"), "id", "left_anti")
    return _patched(kept, final.where("not deleted").select("id", *EDITED_COLUMNS))


def with_synced_mirrors(split: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after the updates and deletions of ``sync_shared``."""
    kept = split.join(changes.where("change = 'deleted'").select(F.col("mirror_id").alias("id")), "id", "left_anti")
    return _patched(kept, changes.where("change = 'updated'").select(
        F.col("mirror_id").alias("id"), "paid_by", "amount", "monthly_amount", "share_ratio", "share_a", "share_b",
        "balance", "entry_date", "merchant", "category", "subcategory", "entry_text",
    ))


def inserted_mirrors(changes: DataFrame, created_at: dt.datetime) -> DataFrame:
    """The new rows (without id) of ``sync_shared``."""
    return changes.where("change = 'inserted'").select(
        "history_id", "ledger_id", "paid_by", F.lit(PARTY_B).alias("owed_by"), "amount", "monthly_amount",
        "share_ratio", "share_a", "share_b", "balance", "entry_date", "merchant", "category", "subcategory",
        "entry_text", F.lit(False).alias("settled"), F.lit(None).cast("timestamp").alias("settled_at"),
        F.lit(False).alias("is_manual"), F.lit(False).alias("is_payment"), F.lit(False).alias("is_ignored"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def manual_rows(accepted: DataFrame) -> DataFrame:
    """split_entries rows (without id) for the accepted entries of ``add_shared_entries``."""
    return accepted.select(
        "request_id", "entry_no", "ledger_id", F.lit(None).cast("bigint").alias("history_id"), "paid_by", "owed_by",
        "amount", F.col("amount").alias("monthly_amount"), "share_ratio", "share_a", "share_b", "balance",
        "entry_date", "merchant", "category", "subcategory", F.lit(None).cast("string").alias("entry_text"),
        "settled", F.when(F.col("settled"), F.col("sent_at")).alias("settled_at"), F.lit(True).alias("is_manual"),
        F.lit(False).alias("is_payment"), F.lit(False).alias("is_ignored"), F.col("sent_at").alias("created_at"),
    )
