"""File-import jobs: statements, legacy workbooks and the ledger append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import imports as IM
from ..operators.ingest import with_new_ids
from ..session import scratch_path
from ..sources.store import TableStore
from ..sources.tables import read_table


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    return IM.read_statements(read_table(spark, folder, "sheet_rows"))


def rejected_statements(spark: SparkSession, folder: str) -> DataFrame:
    return IM.statement_report(read_table(spark, folder, "sheet_rows"))


def import_legacy_history(spark: SparkSession, folder: str) -> DataFrame:
    return IM.import_legacy_history(read_table(spark, folder, "sheet_rows"))


def legacy_import_counts(spark: SparkSession, folder: str) -> DataFrame:
    return IM.import_counts(IM.import_legacy_history(read_table(spark, folder, "sheet_rows")))


def append_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append inserted legacy rows to the ledger (new ids; no check against
    stored rows), laid out by effective month; returns the appended rows."""
    store = TableStore(spark, folder, root or scratch_path(spark, "import-store"))
    rows = IM.legacy_ledger_rows(IM.import_legacy_history(store.read("sheet_rows")))
    with_ids = with_new_ids(rows, store.max_id("ledger_entries"), ["file_name", "row_no"])
    path = scratch_path(spark, "legacy-rows")
    with_ids.write.parquet(path)
    with_ids = spark.read.parquet(path)
    store.append("ledger_entries", with_ids.withColumn("created_at", F.lit(None).cast("timestamp")))
    return with_ids.select(
        "file_name", "row_no", "id", "ledger_id", "entry_date", "entry_text", "category", "sub_category",
        "spend_type", "amount", "merchant", "vpa", "upi_ref", "time_period", "cadence", "divide_by",
        "monthly_amount", "shared_expense", "share_ratio", "final_amount", "exclude_from_training",
    )
