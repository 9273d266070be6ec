"""Money arithmetic on exact decimals.

Amounts are ``decimal(12,2)`` and ratios ``decimal(6,4)``.  Spark's decimal
``round`` rounds half away from zero, which is the rule used everywhere
here; remainders are never redistributed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MONEY = "decimal(12,2)"
RATIO = "decimal(6,4)"
TOTAL = "decimal(22,2)"


def divisor(divide_by) -> Column:
    """The divisor actually used: at least 1 (NULL, 0 and negatives give 1)."""
    d = col_of(divide_by)
    return F.when(d >= 1, d).otherwise(F.lit(1)).cast("int")


def effective_ratio(share_ratio) -> Column:
    """Party A's share: the stored ratio unless it is NULL or 0, then 1."""
    r = col_of(share_ratio).cast(RATIO)
    return F.when(r.isNull() | (r == 0), F.lit(1).cast(RATIO)).otherwise(r)


def round_money(x) -> Column:
    return F.round(col_of(x), 2).cast(MONEY)


def monthly_amount(amount, divide_by) -> Column:
    """amount / divisor, rounded half away from zero to cents."""
    d = divisor(divide_by).cast("decimal(10,0)")
    return round_money(col_of(amount).cast(MONEY) / d)


def final_amount(monthly, share_ratio) -> Column:
    """monthly * ratio, rounded half away from zero to cents."""
    return round_money(col_of(monthly) * effective_ratio(share_ratio))


def derive_amounts(amount, divide_by, share_ratio) -> tuple[Column, Column]:
    m = monthly_amount(amount, divide_by)
    return m, final_amount(m, share_ratio)


def split_shares(monthly, ratio, paid_by) -> tuple[Column, Column, Column]:
    """(share_a, share_b, balance) of a shared expense.

    share_a = round(m * r), share_b = round(m * (1 - r)); the balance is the
    share of whoever did not pay: share_b when A paid, else share_a.
    """
    m = col_of(monthly)
    r = col_of(ratio).cast(RATIO)
    share_a = round_money(m * r)
    share_b = round_money(m * (F.lit(1).cast(RATIO) - r))
    balance = F.when(col_of(paid_by) == "A", share_b).otherwise(share_a).cast(MONEY)
    return share_a, share_b, balance
