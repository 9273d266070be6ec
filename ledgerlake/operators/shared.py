"""Shared expenses between two parties, A and B.

With ``m`` the monthly amount and ``r`` party A's ratio, A's share is
round(m * r) and B's round(m * (1 - r)); a row's balance is the share of
whoever did not pay.  Net balance = balances of rows paid by A minus those
paid by B; positive means B owes A.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, periods
from .ordinal import ordinal_within

PARTY_A, PARTY_B = "A", "B"

LEDGER_COLUMNS = (
    "id", "ledger_id", "entry_date", "paid_by", "owed_by", "amount", "monthly_amount", "share_ratio",
    "share_a", "share_b", "balance", "merchant", "settled", "is_payment", "is_ignored",
)


def in_fiscal_year(year: int, date_col: str = "entry_date"):
    start, end = periods.fiscal_bounds(year)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def shared_ledger(split: DataFrame, fiscal_year: int) -> DataFrame:
    """A fiscal year's rows, newest first per ledger; the date bounds are
    pushed to the Parquet scan."""
    rows = split.where(in_fiscal_year(fiscal_year))
    ranked = ordinal_within(rows, ["ledger_id"], [F.col("entry_date").desc(), F.col("id").desc()], name="position")
    return ranked.select(*LEDGER_COLUMNS, "position")


def _balance_aggs(cond):
    counted = cond & ~F.coalesce(F.col("is_ignored"), F.lit(False))
    not_payment = ~F.coalesce(F.col("is_payment"), F.lit(False))
    by_a = F.col("paid_by") == PARTY_A
    by_b = F.col("paid_by") == PARTY_B

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast(money.TOTAL)

    return [
        (total(F.when(counted & by_a, F.col("balance"))) - total(F.when(counted & by_b, F.col("balance"))))
        .cast(money.TOTAL).alias("net_balance"),
        total(F.when(counted & by_a & not_payment, F.col("monthly_amount"))).alias("a_paid"),
        total(F.when(counted & by_b & not_payment, F.col("monthly_amount"))).alias("b_paid"),
    ]


def shared_summary(split: DataFrame, fiscal_year: int) -> DataFrame:
    """Net balance and what each party paid in one fiscal year, for every
    ledger present (zeros when it has no rows that year)."""
    return split.groupBy("ledger_id").agg(*_balance_aggs(in_fiscal_year(fiscal_year)))


def fiscal_years(split: DataFrame, as_of: dt.date) -> DataFrame:
    """Fiscal years of each ledger's rows, newest first; the as-of year for
    a ledger with no dated rows."""
    per = split.groupBy("ledger_id").agg(
        F.collect_set(F.when(F.col("entry_date").isNotNull(), periods.fiscal_year("entry_date"))).alias("ys")
    )
    years = per.select(
        "ledger_id",
        F.explode(
            F.when(F.size("ys") > 0, F.col("ys")).otherwise(F.array(F.lit(periods.fiscal_year_of(as_of))))
        ).alias("fiscal_year"),
    )
    w = Window.partitionBy("ledger_id").orderBy(F.col("fiscal_year").desc())
    return years.select(
        "ledger_id", F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def shared_balances_all_years(split: DataFrame, as_of: dt.date) -> DataFrame:
    """shared_summary for every (ledger, fiscal year) of fiscal_years."""
    sums = (
        split.where(F.col("entry_date").isNotNull())
        .withColumn("fiscal_year", periods.fiscal_year("entry_date").cast("int"))
        .groupBy("ledger_id", "fiscal_year")
        .agg(*_balance_aggs(F.lit(True)))
    )
    pairs = fiscal_years(split, as_of).select("ledger_id", "fiscal_year")
    zero = F.lit(0).cast(money.TOTAL)
    return pairs.join(sums, ["ledger_id", "fiscal_year"], "left").select(
        "ledger_id", "fiscal_year",
        F.coalesce("net_balance", zero).alias("net_balance"),
        F.coalesce("a_paid", zero).alias("a_paid"),
        F.coalesce("b_paid", zero).alias("b_paid"),
    )


MIRROR_COLUMNS = (
    "id", "ledger_id", "history_id", "paid_by", "owed_by", "amount", "monthly_amount", "share_ratio",
    "share_a", "share_b", "balance", "entry_date", "merchant", "category", "subcategory", "entry_text",
    "settled", "settled_at", "is_manual", "is_payment", "is_ignored", "created_at",
)


def mirror_values(rows: DataFrame, paid_by=None) -> DataFrame:
    """Shared-row values of ledger rows (id, amount, monthly_amount,
    share_ratio, entry_date, merchant, category, sub_category, entry_text):
    m = monthly amount or amount, r = ratio with NULL or 0 as 1, shares and
    the balance by ``paid_by`` (default party A)."""
    payer = paid_by if paid_by is not None else F.lit(PARTY_A)
    m = F.coalesce(F.col("monthly_amount"), F.col("amount")).cast(money.MONEY)
    r = money.effective_ratio("share_ratio")
    share_a, share_b, balance = money.split_shares(m, r, payer)
    return rows.select(
        F.col("id").alias("history_id"), "ledger_id",
        payer.alias("paid_by"),
        F.col("amount").cast(money.MONEY).alias("amount"),
        m.alias("monthly_amount"), r.alias("share_ratio"),
        share_a.alias("share_a"), share_b.alias("share_b"), balance.alias("balance"),
        "entry_date", "merchant", "category", F.col("sub_category").alias("subcategory"), "entry_text",
    )


def new_mirrors(rows: DataFrame, scope: dt.date, created_at: dt.datetime) -> DataFrame:
    """Mirrors for shared ledger rows (shared_expense 'Y') dated on or after
    ``scope``; ``id`` is left for the caller to assign."""
    eligible = rows.where((F.col("shared_expense") == "Y") & (F.col("entry_date") >= F.lit(scope)))
    return mirror_values(eligible).select(
        "*",
        F.lit(PARTY_B).alias("owed_by"),
        F.lit(False).alias("settled"), F.lit(None).cast("timestamp").alias("settled_at"),
        F.lit(False).alias("is_manual"), F.lit(False).alias("is_payment"), F.lit(False).alias("is_ignored"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
