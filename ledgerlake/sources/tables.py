"""Reading the ledger tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet`` (a file or a directory of
part files).  Reads are lazy; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "mail_messages",
    "bank_txns",
    "mail_log",
    "txn_exclusions",
    "review_batches",
    "review_items",
    "ledger_entries",
    "split_entries",
    "recurring_defs",
    "edit_requests",
    "sheet_rows",
    "keyword_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).ledger_entries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
