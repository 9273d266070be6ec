"""Results must not depend on how Spark partitions the work, and one
ledger's rows never change another ledger's results."""

from pyspark.sql import functions as F

from ledgerlake.plans import reporting


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ledgers_are_independent(spark, sf_dir, tmp_path):
    ledger = spark.read.parquet(f"{sf_dir}/ledger_entries.parquet")
    one = ledger.where(F.col("ledger_id") == 1)
    folder = str(tmp_path)
    one.write.parquet(f"{folder}/ledger_entries.parquet")
    alone = _rows(reporting.monthly_category_report(spark, folder))
    together = _rows(reporting.monthly_category_report(spark, sf_dir).where(F.col("ledger_id") == 1))
    assert alone == together
