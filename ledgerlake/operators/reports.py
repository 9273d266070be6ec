"""Period reports over the posted ledger (``ledger_entries``).

A row's *effective period* is its stored ``time_period`` (trimmed) when
not blank, else its entry date's 'Mon-YYYY' label; all period reports
group by it.  Spend is ``final_amount``, or ``amount`` where that is NULL.
Every aggregation is partial (map-side) before its shuffle; windows run
only over aggregated rows (categories or periods per ledger), never over
raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, periods
from .ordinal import ordinal_within

TOP_K = 5
UNCATEGORISED = "Uncategorised"


def _category_label():
    c = F.trim(F.col("category"))
    return F.when(c.isNull() | (c == ""), F.lit(UNCATEGORISED)).otherwise(c)


def _spend():
    return F.coalesce(F.col("final_amount"), F.col("amount"))


def with_effective_period(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(
        "effective_period", periods.effective_period("time_period", "entry_date")
    )


def _rank_top(agg: DataFrame, group_keys: list[str]) -> DataFrame:
    """Keep the top five labels per group by total, ties by label, with
    the group's total over all labels."""
    whole = Window.partitionBy(*group_keys)
    ordered = Window.partitionBy(*group_keys).orderBy(F.col("total").desc(), F.col("category").asc())
    return (
        agg.withColumn("period_total", F.sum("total").over(whole).cast(money.TOTAL))
        .withColumn("rank", F.row_number().over(ordered))
        .where(F.col("rank") <= TOP_K)
    )


def top_categories(ledger: DataFrame, period: str) -> DataFrame:
    """Top five categories of one period per ledger, with counts and the
    period's total over all categories."""
    rows = (
        ledger.where(periods.period_prefilter(period))
        .select("ledger_id", periods.effective_period("time_period", "entry_date").alias("p"),
                _category_label().alias("category"), _spend().alias("v"))
        .where(F.col("p") == period)
    )
    agg = rows.groupBy("ledger_id", "category").agg(
        F.sum("v").cast(money.TOTAL).alias("total"), F.count(F.lit(1)).alias("count")
    )
    return _rank_top(agg, ["ledger_id"]).select(
        "ledger_id", F.col("rank").cast("int").alias("rank"), "category", "total", "count", "period_total"
    )


def compare_periods(ledger: DataFrame, period: str, other: str) -> DataFrame:
    """As ``top_categories`` for ``period``, plus each category's total in
    ``other`` (NULL when absent there).  Both periods come from one scan."""
    pre = periods.period_prefilter(period) | periods.period_prefilter(other)
    rows = (
        ledger.where(pre)
        .select("ledger_id", periods.effective_period("time_period", "entry_date").alias("p"),
                _category_label().alias("category"), _spend().alias("v"))
        .where(F.col("p").isin(period, other))
    )
    in_p = F.col("p") == period
    agg = (
        rows.groupBy("ledger_id", "category")
        .agg(
            F.sum(F.when(in_p, F.col("v"))).cast(money.TOTAL).alias("total"),
            F.count(F.when(in_p, F.lit(1))).alias("count"),
            F.sum(F.when(F.col("p") == other, F.col("v"))).cast(money.TOTAL).alias("other_total"),
        )
        .where(F.col("count") > 0)
    )
    return _rank_top(agg, ["ledger_id"]).select(
        "ledger_id", F.col("rank").cast("int").alias("rank"), "category", "total", "count",
        "period_total", "other_total",
    )


def monthly_category_report(ledger: DataFrame) -> DataFrame:
    """For every ledger and every month-naming period it has: the top five
    categories, each with its total in the previous calendar month."""
    rows = ledger.select(
        "ledger_id",
        periods.effective_period("time_period", "entry_date").alias("effective_period"),
        _category_label().alias("category"),
        _spend().alias("v"),
    )
    agg = rows.groupBy("ledger_id", "effective_period", "category").agg(
        F.sum("v").cast(money.TOTAL).alias("total"), F.count(F.lit(1)).alias("count")
    )
    current = agg.withColumn("_month", periods.period_month("effective_period")).where(
        F.col("_month").isNotNull()
    )
    current = current.withColumn("_prev", periods.month_label(F.add_months("_month", -1)))
    prev = agg.select(
        "ledger_id", F.col("effective_period").alias("_prev"), "category",
        F.col("total").alias("other_total"),
    )
    joined = current.join(prev, ["ledger_id", "_prev", "category"], "left")
    return _rank_top(joined, ["ledger_id", "effective_period"]).select(
        "ledger_id", "effective_period", F.col("rank").cast("int").alias("rank"), "category",
        "total", "count", "period_total", "other_total",
    )


def period_counts(ledger: DataFrame) -> DataFrame:
    """Row count per ledger and effective period, newest month first."""
    agg = (
        ledger.select("ledger_id", periods.effective_period("time_period", "entry_date").alias("effective_period"))
        .groupBy("ledger_id", "effective_period")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("period_month", periods.period_month("effective_period"))
    )
    w = Window.partitionBy("ledger_id").orderBy(
        F.col("period_month").desc_nulls_last(), F.col("effective_period").asc()
    )
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "ledger_id", "effective_period", "period_month", "rows", "rank"
    )


PAGE_SIZE_DEFAULT = 25
PAGE_SIZE_MAX = 5000


def history_page(ledger: DataFrame, period: str, page: int = 1, size: int = PAGE_SIZE_DEFAULT) -> DataFrame:
    """One page of each ledger's rows in a period, ordered by (entry_date,
    id), with the period's row total and page count.  Every ledger of the
    table appears; one whose page is empty gives one row with NULL n."""
    size = max(1, min(PAGE_SIZE_MAX, int(size)))
    page = max(1, int(page))
    lo, hi = (page - 1) * size + 1, page * size
    in_period = ledger.where(periods.period_prefilter(period)).where(
        periods.effective_period("time_period", "entry_date") == period
    )
    numbered = ordinal_within(in_period, ["ledger_id"], ["entry_date", "id"], name="n")
    listed = numbered.where(F.col("n").between(lo, hi)).select(
        "ledger_id", "n", "id", "entry_date", "entry_text",
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("sub_category", F.lit("")).alias("sub_category"),
        F.coalesce("spend_type", F.lit("")).alias("spend_type"),
        "amount",
        F.coalesce("cadence", F.lit("O")).alias("cadence"),
        F.coalesce("divide_by", F.lit(1)).cast("int").alias("divide_by"),
        F.coalesce("shared_expense", F.lit("N")).alias("shared_expense"),
        F.coalesce("share_ratio", F.lit(1).cast(money.RATIO)).cast(money.RATIO).alias("share_ratio"),
        "monthly_amount", "final_amount",
    )
    totals = in_period.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("total"))
    ledgers = ledger.select("ledger_id").distinct()
    out = (
        ledgers.join(totals, "ledger_id", "left")
        .withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))
        .withColumn("pages", F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(size))).cast("int"))
        .join(listed, "ledger_id", "left")
    )
    return out.select(
        "ledger_id", "n", "id", "entry_date", "entry_text", "category", "sub_category", "spend_type",
        "amount", "cadence", "divide_by", "shared_expense", "share_ratio", "monthly_amount",
        "final_amount", "total", "pages",
    )


def backfill_periods(ledger: DataFrame) -> DataFrame:
    """Fill blank periods from the entry date and derive each row's
    effective period and its first-of-month date."""
    eff = periods.effective_period("time_period", "entry_date")
    return ledger.select(
        "id", "ledger_id",
        periods.filled_period("time_period", "entry_date").alias("time_period"),
        eff.alias("effective_period"),
        periods.period_month(eff).alias("period_month"),
    )


def with_filled_periods(ledger: DataFrame) -> DataFrame:
    """The ledger with ``time_period`` filled and ``period_month`` added,
    the layout the ledger is stored in (partitioned by ``period_month``)."""
    eff = periods.effective_period("time_period", "entry_date")
    return ledger.withColumn("time_period", periods.filled_period("time_period", "entry_date")).withColumn(
        "period_month", periods.period_month(eff)
    )


def derive_amounts(ledger: DataFrame) -> DataFrame:
    """Recompute monthly and own-share amounts from amount, divisor and
    ratio, ignoring the stored ones."""
    m, f = money.derive_amounts("amount", "divide_by", "share_ratio")
    return ledger.select("id", "ledger_id", m.alias("monthly_amount"), f.alias("final_amount"))

