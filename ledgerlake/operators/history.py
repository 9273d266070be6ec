"""Changes to the posted ledger from the request log: validated new
entries, annual spreading, edits, re-spreading, deletions, and bringing
old extracts to the current schema.

Each change is a bulk merge: the winning request per target is chosen with
an aggregation (``max_by`` over ``seq``), joined to its target, and the
result written as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, periods
from ..functions.text import strip_ws
from . import requests as Q

LEDGER_COLUMNS = (
    "id", "ledger_id", "entry_date", "entry_text", "category", "sub_category", "spend_type", "amount",
    "merchant", "vpa", "upi_ref", "time_period", "cadence", "divide_by", "monthly_amount", "shared_expense",
    "share_ratio", "final_amount", "exclude_from_training", "created_at",
)

# Columns added to the ledger over time, with the value older rows take.
ADDED_DEFAULTS = {
    "cadence": ("O", "string"),
    "divide_by": (1, "int"),
    "shared_expense": ("N", "string"),
    "share_ratio": (1, money.RATIO),
    "exclude_from_training": (False, "boolean"),
}
NO_DEFAULT = {"monthly_amount": money.MONEY, "final_amount": money.MONEY, "time_period": "string"}
RENAMED = {"date": "entry_date", "entry": "entry_text", "expense": "sub_category", "type": "spend_type"}
BASE_TYPES = {
    "id": "bigint", "ledger_id": "bigint", "entry_date": "date", "entry_text": "string", "category": "string",
    "sub_category": "string", "spend_type": "string", "amount": money.MONEY, "merchant": "string",
    "vpa": "string", "upi_ref": "string", "created_at": "timestamp",
}


def conform_history(ledger: DataFrame) -> DataFrame:
    """Rename old column names, add missing columns, and fill the added
    columns' defaults where NULL."""
    df = ledger
    for old, new in RENAMED.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = []
    for c in LEDGER_COLUMNS:
        if c in ADDED_DEFAULTS:
            value, t = ADDED_DEFAULTS[c]
            current = F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)
            cols.append(F.coalesce(current, F.lit(value).cast(t)).alias(c))
        elif c in NO_DEFAULT:
            t = NO_DEFAULT[c]
            cols.append((F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c))
        else:
            t = BASE_TYPES[c]
            cols.append((F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c))
    return df.select(*cols)


# ---------------------------------------------------------------------------
# New entries
# ---------------------------------------------------------------------------

ENTRY_ACTIONS = ("history.create", "recurring.create", "recurring.replace")


def validate_entries(log: DataFrame) -> DataFrame:
    """Check new manual entries and recurring definitions; valid rows get
    their defaults, rejected rows a reason."""
    reqs = Q.requests(log, ENTRY_ACTIONS).withColumn(
        "body", F.when(F.col("body").isNotNull() & F.col("body").rlike(r"^\s*\{"), F.col("body")).otherwise(F.lit("{}"))
    )
    history = F.col("action") == "history.create"
    text = strip_ws(F.coalesce(Q.field("entry_text"), F.lit("")))
    date_text = strip_ws(F.coalesce(Q.field("entry_date"), F.lit("")))
    reason = (
        F.when(text == "", F.lit("missing_text"))
        .when(history & (date_text == ""), F.lit("missing_date"))
        .when(Q.field("amount").isNull(), F.lit("missing_amount"))
        .when(history & Q.iso_date("entry_date").isNull(), F.lit("bad_date"))
        .when(~Q.is_amount("amount"), F.lit("bad_amount"))
        .when(~Q.has_fitting_divisor(), F.lit("bad_divide_by"))
        .when(~Q.has_fitting_ratio(), F.lit("bad_share_ratio"))
    )
    valid = reason.isNull()
    active = F.when(Q.has_key("active"), F.coalesce(~F.lower(strip_ws(Q.field("active"))).isin("false", "0", ""), F.lit(False)))
    return reqs.select(
        "request_id", "ledger_id", "action", "seq", "sent_at", "target_id",
        valid.alias("valid"), reason.alias("reject_reason"),
        F.when(valid & history, Q.iso_date("entry_date")).alias("entry_date"),
        F.when(valid, text).alias("entry_text"),
        F.when(valid, Q.money_of(Q.number("amount"))).alias("amount"),
        F.when(valid, Q.optional_text("merchant")).alias("merchant"),
        F.when(valid, Q.optional_text("category")).alias("category"),
        F.when(valid, Q.optional_text("sub_category")).alias("sub_category"),
        F.when(valid, Q.optional_text("spend_type")).alias("spend_type"),
        F.when(valid, Q.cadence()).alias("cadence"),
        F.when(valid, Q.divisor()).alias("divide_by"),
        F.when(valid, Q.shared_flag()).alias("shared_expense"),
        F.when(valid, Q.ratio()).alias("share_ratio"),
        F.when(valid, F.coalesce(active, F.lit(True))).alias("active"),
    )


VALIDATED_COLUMNS = (
    "request_id", "ledger_id", "action", "valid", "reject_reason", "entry_date", "entry_text", "amount",
    "merchant", "category", "sub_category", "spend_type", "cadence", "divide_by", "shared_expense",
    "share_ratio", "active",
)


def amortize_entries(validated: DataFrame) -> DataFrame:
    """Ledger rows for valid new entries; cadence 'A' with divisor N > 1
    spreads over N rows (the first on the entry date, the rest on the first
    of each following month), each with the full amount.  Months after the year 9999 get no row."""
    rows = validated.where((F.col("action") == "history.create") & F.col("valid"))
    n = F.when((F.col("cadence") == "A") & (F.col("divide_by") > 1), F.col("divide_by")).otherwise(F.lit(1))
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    spread = rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.least(n - 1, periods.months_left("entry_date")))))
    day = F.when(F.col("k") == 0, F.col("entry_date")).otherwise(
        F.add_months(F.trunc("entry_date", "month"), F.col("k"))
    )
    return spread.select(
        "request_id", F.col("k").cast("int").alias("k"), "ledger_id", day.alias("entry_date"), "entry_text",
        "category", "sub_category", "spend_type", "amount", "merchant",
        periods.month_label(day).alias("time_period"), "cadence", "divide_by", m.alias("monthly_amount"),
        "shared_expense", "share_ratio", f.alias("final_amount"),
        F.lit(True).alias("exclude_from_training"),
    )


# ---------------------------------------------------------------------------
# Edits
# ---------------------------------------------------------------------------


def winning_requests(log: DataFrame, action: str, keys: tuple[str, ...] = ("target_id",)) -> DataFrame:
    """The greatest-seq request per target."""
    reqs = Q.requests(log, [action])
    latest = F.max_by(F.struct(*[c for c in reqs.columns if c not in keys]), "seq")
    return reqs.groupBy(*keys).agg(latest.alias("r")).select(*keys, "r.*")


def history_edits(ledger: DataFrame, log: DataFrame, latest: bool = True) -> tuple[DataFrame, DataFrame]:
    """(edited rows, rejected edits).  Edited rows have every ledger column
    after the edit, plus request_id.  Without ``latest`` every edit gives a
    row, each as if it were the only one."""
    wins = winning_requests(log, "history.update") if latest else Q.requests(log, ["history.update"])
    target = ledger.select(*LEDGER_COLUMNS)
    joined = wins.alias("e").join(
        target.alias("t"), (F.col("e.target_id") == F.col("t.id")) & (F.col("e.ledger_id") == F.col("t.ledger_id")), "left"
    )
    amount_given = Q.has_key("amount", "e.body") & Q.field("amount", "e.body").isNotNull()
    bad_amount = amount_given & ~Q.is_amount("amount", "e.body")
    reason = F.when(F.col("t.id").isNull(), F.lit("not_found")).when(bad_amount, F.lit("bad_amount"))
    reason = reason.when(~Q.has_fitting_numbers("e.body"), F.lit("bad_number"))
    judged = joined.withColumn("_reason", reason)
    rejected = judged.where(F.col("_reason").isNotNull()).select(
        F.col("e.request_id").alias("request_id"), F.col("e.target_id").alias("target_id"),
        F.col("e.ledger_id").alias("ledger_id"), F.col("_reason").alias("reason"),
    )
    ok = judged.where(F.col("_reason").isNull())
    amount = F.when(amount_given, Q.money_of(Q.number("amount", "e.body"))).otherwise(F.col("t.amount"))
    edited = ok.select(
        F.col("e.request_id").alias("request_id"), F.col("e.seq").alias("seq"), F.col("e.sent_at").alias("sent_at"),
        F.col("t.id").alias("id"), F.col("t.ledger_id").alias("ledger_id"), F.col("t.entry_date").alias("entry_date"),
        F.col("t.entry_text").alias("entry_text"),
        strip_ws(F.coalesce(Q.field("category", "e.body"), F.lit(""))).alias("category"),
        strip_ws(F.coalesce(Q.field("sub_category", "e.body"), F.lit(""))).alias("sub_category"),
        strip_ws(F.coalesce(Q.field("spend_type", "e.body"), F.lit(""))).alias("spend_type"),
        amount.alias("amount"),
        F.col("t.merchant").alias("merchant"), F.col("t.vpa").alias("vpa"), F.col("t.upi_ref").alias("upi_ref"),
        Q.optional_text("time_period", "e.body").alias("time_period"),
        Q.cadence("cadence", "e.body").alias("cadence"),
        Q.divisor("divide_by", "e.body").alias("divide_by"),
        Q.shared_flag("shared_expense", "e.body").alias("shared_expense"),
        Q.ratio("share_ratio", "e.body").alias("share_ratio"),
        F.col("t.exclude_from_training").alias("exclude_from_training"),
        F.col("t.created_at").alias("created_at"),
    )
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    edited = edited.withColumn("monthly_amount", m).withColumn("final_amount", f)
    return edited.select("request_id", "seq", *LEDGER_COLUMNS), rejected


def apply_history_edits(ledger: DataFrame, log: DataFrame) -> DataFrame:
    edited, _ = history_edits(ledger, log)
    return edited.select(*LEDGER_COLUMNS)


def reamortize_entries(ledger: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, rejected): for each annual edit with divisor N > 1 (the
    latest per ledger and stored text), the same-text rows of the next 11
    months that it removes and the N - 1 monthly rows it adds."""
    edited, _ = history_edits(ledger, log)
    annual = edited.where((F.col("cadence") == "A") & (F.col("divide_by") > 1))
    w = Window.partitionBy("ledger_id", "entry_text").orderBy(F.col("seq").desc())
    ranked = annual.withColumn("_r", F.row_number().over(w))
    rejected = ranked.where(F.col("_r") > 1).select("request_id", F.col("id").alias("target_id"), "ledger_id")
    chosen = ranked.where(F.col("_r") == 1).drop("_r")
    months = chosen.select(
        "request_id", F.col("id").alias("target_id"), "ledger_id", "entry_text",
        F.explode(F.sequence(F.lit(1), F.lit(11))).alias("j"), "entry_date",
    ).withColumn("label", periods.month_label(F.add_months(F.trunc("entry_date", "month"), F.col("j"))))
    stored = ledger.select(
        F.col("id").alias("removed_id"), "ledger_id", "entry_text", F.col("time_period").alias("label"),
        F.col("entry_date").alias("r_date"), F.col("amount").alias("r_amount"),
        F.col("monthly_amount").alias("r_monthly"), F.col("final_amount").alias("r_final"),
    )
    removed = months.join(stored, ["ledger_id", "entry_text", "label"]).where(
        F.col("removed_id") != F.col("target_id")
    ).select(
        F.lit("removed").alias("change"), "request_id", "target_id", F.lit(None).cast("int").alias("k"),
        "removed_id", "ledger_id", F.col("r_date").alias("entry_date"), "entry_text",
        F.col("r_amount").alias("amount"), F.col("label").alias("time_period"),
        F.col("r_monthly").alias("monthly_amount"), F.col("r_final").alias("final_amount"),
    )
    added_rows = chosen.withColumn("k", F.explode(F.slice(F.sequence(F.lit(0), F.least(F.col("divide_by") - 1, periods.months_left("entry_date"))), 2, 1 << 30)))
    day = F.add_months(F.trunc("entry_date", "month"), F.col("k"))
    added = added_rows.select(
        F.lit("added").alias("change"), "request_id", F.col("id").alias("target_id"), F.col("k").cast("int").alias("k"),
        F.lit(None).cast("bigint").alias("removed_id"), "ledger_id", day.alias("entry_date"), "entry_text",
        F.col("monthly_amount").alias("amount"), periods.month_label(day).alias("time_period"),
        "monthly_amount", "final_amount",
    )
    return removed.unionByName(added), rejected


def reamortized_rows(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """The added rows of ``reamortize_entries`` as full ledger rows (ids
    left to the caller)."""
    edited, _ = history_edits(ledger, log)
    changes, _ = reamortize_entries(ledger, log)
    added = changes.where(F.col("change") == "added")
    src = edited.select(
        F.col("id").alias("target_id"), "category", "sub_category", "spend_type", "shared_expense", "share_ratio",
        "divide_by",
    )
    def blank_null(c):
        return F.when(strip_ws(F.col(c)) != "", strip_ws(F.col(c)))

    return added.join(src, "target_id").select(
        "ledger_id", "entry_date", "entry_text", blank_null("category").alias("category"),
        blank_null("sub_category").alias("sub_category"), blank_null("spend_type").alias("spend_type"),
        "amount", F.lit(None).cast("string").alias("merchant"), F.lit(None).cast("string").alias("vpa"),
        F.lit(None).cast("string").alias("upi_ref"), "time_period", F.lit("A").alias("cadence"), "divide_by",
        "monthly_amount", "shared_expense", "share_ratio", "final_amount",
        F.lit(True).alias("exclude_from_training"), "target_id", "k",
    )


def delete_history(ledger: DataFrame, split: DataFrame, log: DataFrame) -> DataFrame:
    """Rows removed by delete requests: the ledger row (same id and ledger)
    and its shared mirrors, each credited to the earliest removing request."""
    reqs = Q.requests(log, ["history.delete"])
    first = reqs.groupBy("target_id", "ledger_id").agg(F.min_by("request_id", "seq").alias("request_id"))
    hit = first.join(ledger.select(F.col("id").alias("target_id"), "ledger_id"), ["target_id", "ledger_id"])
    from_ledger = hit.select(F.lit("ledger_entries").alias("source"), F.col("target_id").alias("id"), "ledger_id", "request_id")
    mirrors = split.select("id", F.col("history_id").alias("target_id"), F.col("ledger_id").alias("m_ledger"))
    from_split = hit.join(mirrors, "target_id").select(
        F.lit("split_entries").alias("source"), "id", F.col("m_ledger").alias("ledger_id"), "request_id"
    )
    return from_ledger.unionByName(from_split)


def as_of_timestamp(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())
