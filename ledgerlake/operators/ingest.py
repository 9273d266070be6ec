"""Alert ingest: seen-message split, duplicate detection, per-message
outcomes, the run report, and the transaction and message-log changes.

Duplicates are judged per ledger.  A row with a UPI reference is matched
on it; any other row on (amount, date, format, merchant) when all four are
set.  Stored transactions win (smallest id first), then the earliest
candidate by (received_at, message_id).  A row has one key only: one with a
reference never competes for (amount, date, format, merchant).  Both passes are ``min_by`` aggregations, so a hot key
or ledger is combined map-side before the shuffle; stored rows are first
semi-joined to the candidates' keys so the full history is never shuffled
in whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from . import alerts as A
from .ordinal import ordinal_within

SNIPPET_LENGTH = 100
TXN_FIELDS = A.PARSED_COLUMNS


def compact_messages(mail: DataFrame, as_of: dt.datetime, bank: str, zone: str) -> DataFrame:
    """Parse every message row, then keep one row per id.

    Parsing before de-duplicating means only the compact parsed rows are
    shuffled, not the raw MIME payloads."""
    parsed = A.with_parsed(A.with_bodies(mail, as_of), bank, zone)
    snippet = F.substring(F.regexp_replace(F.col("body"), "\n", " "), 1, SNIPPET_LENGTH)
    return A.distinct_messages(
        parsed.select(
            "id", "ledger_id", "sender", "received_at", "parsed", "blank", snippet.alias("snippet"),
        )
    )


def logged_ids(log: DataFrame) -> DataFrame:
    return log.select(F.col("message_id").alias("id")).distinct().withColumn("_logged", F.lit(True))


def skip_processed(messages: DataFrame, log: DataFrame, txns: DataFrame) -> DataFrame:
    """Per distinct message: already logged (any status), and for logged
    ones what was stored for it."""
    ids = messages.select("id", "ledger_id").dropDuplicates(["id"])
    flagged = ids.join(logged_ids(log), "id", "left").withColumn(
        "already_processed", F.coalesce("_logged", F.lit(False))
    )
    stored = txns.select(
        F.col("message_id").alias("id"), F.col("merchant").alias("stored_merchant"),
        F.col("amount").alias("stored_amount"), F.col("type").alias("stored_type"),
    ).dropDuplicates(["id"])
    out = flagged.join(stored, "id", "left")
    keep = F.col("already_processed")
    return out.select(
        F.col("id").alias("message_id"), "ledger_id", "already_processed",
        F.when(keep, F.col("stored_merchant")).alias("stored_merchant"),
        F.when(keep, F.col("stored_amount")).alias("stored_amount"),
        F.when(keep, F.col("stored_type")).alias("stored_type"),
    )


_COMPOSITE = ("amount", "date", "format", "merchant")


def _full_composite():
    cond = None
    for c in _COMPOSITE:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def _stored_prio():
    return F.struct(
        F.lit(0).alias("k"), F.col("id").cast("bigint").alias("i"),
        F.lit(0).cast("timestamp").alias("t"), F.col("message_id").alias("m"),
    )


def _cand_prio():
    return F.struct(
        F.lit(1).alias("k"), F.lit(0).cast("bigint").alias("i"),
        F.col("received_at").alias("t"), F.col("message_id").alias("m"),
    )


def dedupe(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark candidates (message_id, ledger_id, received_at and the parsed
    fields) that repeat a stored row or an earlier candidate.

    Returns message_id, ledger_id, key_kind, is_duplicate, duplicate_of."""
    cand = candidates.select("message_id", "ledger_id", "received_at", "upi_ref", *_COMPOSITE)
    store = stored.select("id", "message_id", "ledger_id", "upi_ref", *_COMPOSITE)

    # Pass 1: the UPI reference.
    ref_c = cand.where(F.col("upi_ref").isNotNull())
    ref_keys = ref_c.select("ledger_id", "upi_ref").distinct()
    ref_s = store.where(F.col("upi_ref").isNotNull()).join(ref_keys, ["ledger_id", "upi_ref"], "left_semi")
    ref_all = ref_s.select("ledger_id", "upi_ref", "message_id", _stored_prio().alias("p")).unionByName(
        ref_c.select("ledger_id", "upi_ref", "message_id", _cand_prio().alias("p"))
    )
    ref_win = ref_all.groupBy("ledger_id", "upi_ref").agg(F.min_by("message_id", "p").alias("winner"))
    ref_out = ref_c.join(ref_win, ["ledger_id", "upi_ref"]).select(
        "message_id", "ledger_id", "received_at", *_COMPOSITE, F.lit("upi_ref").alias("key_kind"),
        (F.col("winner") != F.col("message_id")).alias("is_duplicate"),
        F.when(F.col("winner") != F.col("message_id"), F.col("winner")).alias("duplicate_of"),
    )

    # Pass 2: (amount, date, format, merchant) for rows without a reference.
    comp_c = cand.where(F.col("upi_ref").isNull() & _full_composite())
    comp_keys = comp_c.select("ledger_id", *_COMPOSITE).distinct()
    comp_s = store.where(F.col("upi_ref").isNull() & _full_composite()).join(comp_keys, ["ledger_id", *_COMPOSITE], "left_semi")
    comp_all = (
        comp_s.select("ledger_id", *_COMPOSITE, "message_id", _stored_prio().alias("p"))
        .unionByName(comp_c.select("ledger_id", *_COMPOSITE, "message_id", _cand_prio().alias("p")))
    )
    comp_win = comp_all.groupBy("ledger_id", *_COMPOSITE).agg(F.min_by("message_id", "p").alias("winner"))
    comp_out = comp_c.join(comp_win, ["ledger_id", *_COMPOSITE]).select(
        "message_id", "ledger_id", F.lit("composite").alias("key_kind"),
        (F.col("winner") != F.col("message_id")).alias("is_duplicate"),
        F.when(F.col("winner") != F.col("message_id"), F.col("winner")).alias("duplicate_of"),
    )

    none_out = cand.where(F.col("upi_ref").isNull() & ~_full_composite()).select(
        "message_id", "ledger_id", F.lit("none").alias("key_kind"), F.lit(False).alias("is_duplicate"),
        F.lit(None).cast("string").alias("duplicate_of"),
    )
    cols = ["message_id", "ledger_id", "key_kind", "is_duplicate", "duplicate_of"]
    return ref_out.select(*cols).unionByName(comp_out.select(*cols)).unionByName(none_out.select(*cols))


def outcomes(messages: DataFrame, log: DataFrame | None, stored: DataFrame) -> DataFrame:
    """One outcome per compact message (see ``compact_messages``): status,
    reason and snippet, plus the parsed transaction fields.  ``log`` may be
    None when the messages are known to be unlogged."""
    if log is None:
        flagged = messages.withColumn("already", F.lit(False))
    else:
        flagged = messages.join(logged_ids(log), "id", "left").withColumn(
            "already", F.coalesce("_logged", F.lit(False))
        ).drop("_logged")
    ok = ~F.col("already") & F.col("parsed").isNotNull() & F.coalesce(F.col("parsed.valid"), F.lit(False))
    flat = flagged.select(
        F.col("id").alias("message_id"), "ledger_id", "received_at", "already", "blank", "snippet",
        F.col("parsed").isNotNull().alias("matched"),
        F.coalesce(F.col("parsed.valid"), F.lit(False)).alias("valid"),
        ok.alias("candidate"),
        *[F.col(f"parsed.{c}").alias(c) for c in TXN_FIELDS],
    )
    # The judged messages feed several branches below; cut the lineage so
    # decoding and parsing run once.
    shared_dir(flat.sparkSession)
    flat = flat.checkpoint()
    dups = dedupe(flat.where(F.col("candidate")), stored).select("message_id", "is_duplicate", "duplicate_of")
    joined = flat.join(dups, "message_id", "left")
    status = (
        F.when(F.col("already"), F.lit("skipped"))
        .when(F.col("blank"), F.lit("failed"))
        .when(~F.col("matched"), F.lit("failed"))
        .when(~F.col("valid"), F.lit("failed"))
        .when(F.coalesce(F.col("is_duplicate"), F.lit(False)), F.lit("skipped"))
        .otherwise(F.lit("success"))
    )
    reason = (
        F.when(F.col("already"), F.lit("already processed"))
        .when(F.col("blank"), F.lit("empty body"))
        .when(~F.col("matched"), F.lit("unrecognised format"))
        .when(~F.col("valid"), F.lit("unexpected error"))
        .when(F.coalesce(F.col("is_duplicate"), F.lit(False)), F.concat(F.lit("duplicate of "), F.col("duplicate_of")))
    )
    return joined.select(
        "message_id", "ledger_id", "received_at",
        status.alias("status"), reason.alias("reason"),
        F.when(F.col("already") | F.col("blank") | F.col("matched"), F.lit(None).cast("string"))
        .otherwise(F.col("snippet")).alias("snippet"),
        *TXN_FIELDS,
    )


def run_report(results: DataFrame) -> DataFrame:
    """Per ledger: processed, skipped and failed counts and the status."""
    agg = results.groupBy("ledger_id").agg(
        F.count(F.when(F.col("status") == "success", 1)).alias("processed"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    )
    return agg.select(
        "ledger_id", "processed", "skipped", "failed",
        F.when(F.col("failed") > 0, F.lit("partial_failure")).otherwise(F.lit("success")).alias("status"),
        ((F.col("processed") == 0) & (F.col("skipped") == 0)).alias("no_transactions"),
    )


def report_lines(results: DataFrame, zone: str) -> DataFrame:
    """One printable detail line per message, times at the bank's zone."""
    local = F.date_format(F.from_utc_timestamp("received_at", zone), "dd MMM yyyy HH:mm")
    amount = F.when(F.col("amount").isNotNull(), F.concat(F.lit("Rs. "), F.format_number("amount", 2)))
    line = F.concat_ws(
        "  ", F.col("status"), F.concat(F.lit("id="), F.col("message_id")), F.col("reason"),
        F.upper("format"), F.col("type"), amount, F.col("merchant"), F.concat(local, F.lit(f" ({zone})")),
        F.col("snippet"),
    )
    return results.select("ledger_id", "message_id", "status", line.alias("line"))


def new_log_rows(results: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Message-log writes for every message handled (not already logged)."""
    return results.where(F.col("reason").isNull() | (F.col("reason") != "already processed")).select(
        "message_id", "ledger_id", F.lit(processed_at).cast("timestamp").alias("processed_at"), "status",
        F.col("reason").alias("notes"),
    )


def successes(results: DataFrame) -> DataFrame:
    return results.where(F.col("status") == "success").select("message_id", "ledger_id", *TXN_FIELDS)


def with_new_ids(rows: DataFrame, base_id: int, order: Sequence) -> DataFrame:
    """Ids base_id + 1, base_id + 2, ... in ``order`` (which must be total)."""
    numbered = ordinal_within(rows, [], list(order), name="_k", kind="bigint")
    return numbered.withColumn("id", (F.lit(base_id) + F.col("_k")).cast("bigint")).drop("_k")


def append_rows(stored: DataFrame, new_rows: DataFrame, base_id: int, created_at: dt.datetime) -> DataFrame:
    """The new transactions to append: those whose message id is not
    stored yet, with fresh ids and created_at."""
    fresh = new_rows.join(stored.select("message_id"), "message_id", "left_anti")
    with_ids = with_new_ids(fresh, base_id, ["date", "message_id"])
    return with_ids.withColumn("created_at", F.lit(created_at).cast("timestamp"))


def upsert_message_log(log: DataFrame) -> DataFrame:
    """The current row per message: latest processed_at, ties broken by the
    greatest (status, notes) with NULL notes lowest."""
    order = F.struct(
        F.col("processed_at").alias("t"), F.col("status").alias("s"),
        F.col("notes").isNotNull().alias("has_notes"), F.coalesce("notes", F.lit("")).alias("n"),
    )
    latest = F.max_by(F.struct("ledger_id", "processed_at", "status", "notes"), order)
    return log.groupBy("message_id").agg(latest.alias("r")).select(
        "message_id", "r.ledger_id", "r.processed_at", "r.status", "r.notes"
    )


def message_states(log: DataFrame, txns: DataFrame) -> DataFrame:
    """The current status and reason of every logged message, and the transaction stored for it."""
    stored = txns.select("message_id", "date", "amount", "merchant", "upi_ref")
    current = upsert_message_log(log).select("message_id", "ledger_id", "status", F.col("notes").alias("reason"))
    return current.join(stored, "message_id", "left")
