"""What a log of single requests leaves behind when each acts on the result of those before it.

Requests only affect each other if they touch the same rows: a batch and its items, or ledger entries of one text,
as spreading an annual cost replaces that text's rows in other months.  So the log is
split into such groups, and the order is kept inside each.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, periods
from ..functions.text import blank_to_null
from . import history as H
from . import requests as Q

_BEFORE_ALL = -(1 << 63)


def batch_fates(batches: DataFrame, log: DataFrame) -> DataFrame:
    """batch_id, reviewed, completed (seq and time) and deleted (seq) of every batch that commands reach while it is open.

    Only a reviewed batch can be completed.  Whichever of completion and deletion comes first rules out the other.
    """
    seq, action = F.col("seq"), F.col("action")
    events = log.where(action.startswith("batch.")).select("batch_id", "action", "seq", "sent_at").join(
        batches.where(F.col("status").isin("pending", "reviewed")).select(F.col("id").alias("batch_id"), "status"), "batch_id")
    ready = F.when(F.col("status") == "reviewed", F.lit(_BEFORE_ALL)).otherwise(F.min(F.when(action == "batch.review", seq)).over(Window.partitionBy("batch_id")))
    found = events.withColumn("ready", ready).groupBy("batch_id").agg(
        F.max("ready").isNotNull().alias("reviewed"),
        F.min(F.when((action == "batch.complete") & (seq > F.col("ready")), F.struct("seq", "sent_at"))).alias("completed"),
        F.min(F.when(action == "batch.delete", seq)).alias("deleted"),
    )
    done, gone = F.col("completed.seq"), F.col("deleted")
    return found.select(
        "batch_id", "reviewed", F.when(gone.isNull() | (done < gone), F.col("completed")).alias("completed"), F.when(done.isNull() | (gone < done), gone).alias("deleted")
    )


def batches_after(batches: DataFrame, fates: DataFrame) -> DataFrame:
    """The batches in their last state."""
    done = F.col("completed").isNotNull()
    return (
        batches.join(fates.withColumnRenamed("batch_id", "id"), "id", "left").where("deleted is null")
        .withColumn("status", F.when(done, F.lit("complete")).when(F.col("reviewed"), F.lit("reviewed")).otherwise(F.col("status")))
        .withColumn("completed_at", F.when(done, F.col("completed.sent_at")).otherwise(F.col("completed_at")))
        .select(*batches.columns)
    )


def item_requests(log: DataFrame, fates: DataFrame) -> DataFrame:
    """Item edits and removals that reach an existing batch, with ``posted``: whether they come before its completion.

    Edits with numbers that don't fit are left out, so that the edit before them stays.
    """
    fits = (F.col("action") == "item.delete") | ((F.col("action") == "item.update") & Q.has_fitting_numbers())
    known = log.where(fits).join(fates.select("batch_id", "completed", "deleted"), "batch_id", "left")
    alive = F.col("deleted").isNull() | (F.col("seq") < F.col("deleted"))
    return known.where(alive).select(*log.columns, F.coalesce(F.col("seq") < F.col("completed.seq"), F.lit(False)).alias("posted"))


_PLAYED = "request_id string, target_id long, gone boolean"


def _play(events: pa.Table) -> pa.Table:
    """Go through the requests on the ledger rows of one text.

    Returns the requests that find their row, and every row with whether it is gone in the end.
    """
    rows = sorted(events.to_pylist(), key=lambda e: e["seq"])
    period = {e["target_id"]: e["stored_period"] for e in rows}
    gone: set[int] = set()
    applied = []
    for e in rows:
        own = e["target_id"]
        if own in gone:
            continue
        applied.append((e["request_id"], own))
        if e["deletes"]:
            gone.add(own)
            continue
        period[own] = e["new_period"]
        if e["replaced"]:
            gone.update(t for t, p in period.items() if t != own and p in e["replaced"])
    return pa.table({
        "request_id": pa.array([r for r, _ in applied] + [None] * len(period), pa.string()),
        "target_id": pa.array([t for _, t in applied] + list(period), pa.int64()),
        "gone": pa.array([False] * len(applied) + [t in gone for t in period], pa.bool_()),
    })


def _replaced_months(entry_date: str):
    """The periods of the eleven months after a date."""
    return F.transform(F.sequence(F.lit(1), F.lit(11)), lambda j: periods.month_label(F.add_months(F.trunc(entry_date, "month"), j.cast("int"))))


def play_ledger_requests(ledger: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edits, played).

    ``edits`` has a row for every edit and its ledger row as if no other request had come; its ``amount`` is NULL unless given.
    ``played`` tells which edits and deletions find their row, and which rows they leave.
    """
    edits, _ = H.history_edits(ledger.withColumn("amount", F.lit(None).cast(money.MONEY)), log, latest=False)
    annual = (F.col("cadence") == "A") & (F.col("divide_by") > 1)
    changed = edits.select("request_id", "seq", F.col("id").alias("target_id"), F.lit(False).alias("deletes"), F.col("time_period").alias("new_period"),
                           F.when(annual, _replaced_months("entry_date")).alias("replaced"))
    deleted = Q.requests(log, ["history.delete"]).join(ledger.select(F.col("id").alias("target_id"), "ledger_id"), ["target_id", "ledger_id"])
    deleted = deleted.select("request_id", "seq", "target_id", F.lit(True).alias("deletes"), F.lit(None).cast("string").alias("new_period"),
                             F.lit(None).cast("array<string>").alias("replaced"))
    rows = ledger.select(F.col("id").alias("target_id"), "ledger_id", "entry_text", F.col("time_period").alias("stored_period"))
    played = changed.unionByName(deleted).join(rows, "target_id").groupBy("ledger_id", "entry_text").applyInArrow(_play, _PLAYED)
    return edits, played


def timeline(ledger: DataFrame, edits: DataFrame, played: DataFrame) -> DataFrame:
    """The edits that found their row, each with the row as it was right after it."""
    so_far = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    return (
        edits.join(played.select("request_id"), "request_id", "left_semi").join(ledger.select("id", F.col("amount").alias("stored")), "id")
        .withColumn("amount", F.coalesce(F.last("amount", ignorenulls=True).over(so_far), "stored")).drop("stored")
        .withColumn("monthly_amount", m).withColumn("final_amount", f)
    )


def spread_rows(edits: DataFrame) -> DataFrame:
    """The rows that annual edits with divisor N add in the N - 1 months after theirs, without ids."""
    annual = edits.where((F.col("cadence") == "A") & (F.col("divide_by") > 1))
    months = F.sequence(F.lit(0), F.least(F.col("divide_by") - 1, periods.months_left("entry_date")))
    rows = annual.withColumn("k", F.explode(months)).where("k > 0")
    day = F.add_months(F.trunc("entry_date", "month"), F.col("k"))
    none = F.lit(None).cast("string")
    return rows.select(
        "seq", F.col("k").cast("long").alias("k"), "ledger_id", day.alias("entry_date"), "entry_text", *(blank_to_null(c).alias(c) for c in ("category", "sub_category", "spend_type")),
        F.col("monthly_amount").alias("amount"), none.alias("merchant"), none.alias("vpa"), none.alias("upi_ref"), periods.month_label(day).alias("time_period"), "cadence",
        "divide_by", "monthly_amount", "shared_expense", "share_ratio", "final_amount", F.lit(True).alias("exclude_from_training"),
    )


def replaced_periods(edits: DataFrame) -> DataFrame:
    """ledger_id, entry_text and time_period of the rows that annual edits replace, with the last such edit's ``replaced_seq``."""
    annual = edits.where((F.col("cadence") == "A") & (F.col("divide_by") > 1))
    return (
        annual.select("ledger_id", "entry_text", F.explode(_replaced_months("entry_date")).alias("time_period"), "seq")
        .groupBy("ledger_id", "entry_text", "time_period").agg(F.max("seq").alias("replaced_seq"))
    )
