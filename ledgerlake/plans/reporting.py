"""Report jobs: read the ledger from a table folder and run one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..session import scratch_path
from ..sources.store import TableStore
from ..sources.tables import read_table
from . import defaults


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_entries")


def top_categories(spark: SparkSession, folder: str, period: str = defaults.REPORT_PERIOD) -> DataFrame:
    return reports.top_categories(_ledger(spark, folder), period)


def compare_periods(
    spark: SparkSession,
    folder: str,
    period: str = defaults.REPORT_PERIOD,
    other: str = defaults.COMPARE_PERIOD,
) -> DataFrame:
    return reports.compare_periods(_ledger(spark, folder), period, other)


def monthly_category_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_category_report(_ledger(spark, folder))


def period_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_counts(_ledger(spark, folder))


def history_page(
    spark: SparkSession,
    folder: str,
    period: str = defaults.REPORT_PERIOD,
    page: int = defaults.HISTORY_PAGE,
    size: int = defaults.HISTORY_PAGE_SIZE,
) -> DataFrame:
    return reports.history_page(_ledger(spark, folder), period, page, size)


def backfill_periods(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fill blank periods and write the ledger back (a new version in the
    store, laid out by effective month); returns the per-row periods."""
    store = TableStore(spark, folder, root or scratch_path(spark, "periods-store"))
    ledger = store.read("ledger_entries")
    filled = reports.with_filled_periods(ledger).drop("period_month")
    store.replace("ledger_entries", filled)
    return reports.backfill_periods(ledger)


def derive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.derive_amounts(_ledger(spark, folder))
