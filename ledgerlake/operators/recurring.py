"""Recurring definitions: catalog, statistics and monthly generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money, periods
from .ordinal import ordinal_within


def _with_defaults(defs: DataFrame) -> DataFrame:
    return (
        defs.withColumn("cadence", F.coalesce("cadence", F.lit("O")))
        .withColumn("divide_by", F.coalesce("divide_by", F.lit(1)).cast("int"))
        .withColumn("shared_expense", F.coalesce("shared_expense", F.lit("N")))
        .withColumn("share_ratio", F.coalesce("share_ratio", F.lit(1).cast(money.RATIO)).cast(money.RATIO))
    )


def recurring_catalog(defs: DataFrame) -> DataFrame:
    """Definitions with defaults and the monthly own-share cost each
    generates, active ones first then by id, per ledger."""
    d = _with_defaults(defs)
    _, cost = money.derive_amounts("amount", "divide_by", "share_ratio")
    d = d.withColumn("monthly_cost", cost)
    ranked = ordinal_within(d, ["ledger_id"], [F.col("active").desc_nulls_last(), F.col("id").asc()], name="rank")
    return ranked.select(
        "id", "ledger_id", "entry_text", "merchant", "amount", "category", "sub_category", "spend_type",
        "cadence", "divide_by", "shared_expense", "share_ratio", "active", "last_generated",
        "monthly_cost", "rank",
    )


def recurring_stats(defs: DataFrame) -> DataFrame:
    return defs.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("definitions"),
        F.count(F.when(F.col("active"), F.lit(1))).alias("active"),
        F.max("last_generated").alias("latest_generated"),
    )


def due_definitions(defs: DataFrame, as_of: dt.date) -> DataFrame:
    """Active definitions not yet generated in as_of's month."""
    month = dt.date(as_of.year, as_of.month, 1)
    return defs.where(
        F.coalesce(F.col("active"), F.lit(False))
        & (F.col("last_generated").isNull() | (F.col("last_generated") < F.lit(month)))
    )


def generate_recurring(defs: DataFrame, as_of: dt.date) -> DataFrame:
    """One ledger row per due definition, dated the first of as_of's month."""
    month = dt.date(as_of.year, as_of.month, 1)
    due = due_definitions(defs, as_of)
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    return due.select(
        F.col("id").alias("definition_id"),
        "ledger_id",
        F.lit(month).alias("entry_date"),
        "entry_text", "merchant", "amount", "category", "sub_category", "spend_type",
        periods.month_label(F.lit(month)).alias("time_period"),
        F.coalesce("cadence", F.lit("O")).alias("cadence"),
        money.divisor("divide_by").alias("divide_by"),
        m.alias("monthly_amount"),
        "shared_expense",
        F.col("share_ratio").cast(money.RATIO).alias("share_ratio"),
        f.alias("final_amount"),
        F.lit(True).alias("exclude_from_training"),
    )


def mark_generated(defs: DataFrame, as_of: dt.date) -> DataFrame:
    """Definitions with last_generated set to as_of where they were due."""
    due = due_definitions(defs, as_of).select(F.col("id").alias("_due"))
    return (
        defs.join(due, defs["id"] == due["_due"], "left")
        .withColumn("last_generated", F.when(F.col("_due").isNotNull(), F.lit(as_of)).otherwise(F.col("last_generated")))
        .drop("_due")
    )
