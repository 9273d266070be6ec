"""Alert-ingest jobs: the per-step queries, the daily batch ingest that
writes transactions and the message log, and the message log collapse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..operators import ingest as I
from ..session import scratch_path, shared_dir
from ..sources.store import TableStore
from ..sources.tables import read_table
from . import defaults

TXN_COLUMNS = ("message_id", "ledger_id", *I.TXN_FIELDS)


def _mail(spark, folder):
    return read_table(spark, folder, "mail_messages")


def scan_messages(
    spark: SparkSession, folder: str, senders: Sequence[str] = defaults.ALERT_SENDERS,
    start: dt.datetime = defaults.SCAN_START, as_of: dt.datetime = defaults.AS_OF,
) -> DataFrame:
    return A.scan_messages(_mail(spark, folder), senders, start, as_of)


def extract_bodies(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return A.extract_bodies(_mail(spark, folder), as_of)


def html_to_text(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return A.html_to_text(_mail(spark, folder), as_of)


def detect_alert_format(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF,
                        bank: str = defaults.BANK_NAME) -> DataFrame:
    return A.detect_alert_format(_mail(spark, folder), as_of, bank)


def _parsed(spark, folder, as_of, bank, zone) -> DataFrame:
    msgs = I.compact_messages(_mail(spark, folder), as_of, bank, zone)
    ok = msgs.where(F.col("parsed").isNotNull() & F.col("parsed.valid"))
    return ok.select(
        F.col("id").alias("message_id"), "ledger_id", "received_at",
        *[F.col(f"parsed.{c}").alias(c) for c in I.TXN_FIELDS],
    )


def parse_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF,
                 bank: str = defaults.BANK_NAME, zone: str = defaults.BANK_ZONE) -> DataFrame:
    return _parsed(spark, folder, as_of, bank, zone).select(*TXN_COLUMNS)


def resolve_event_time(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF,
                       bank: str = defaults.BANK_NAME, zone: str = defaults.BANK_ZONE) -> DataFrame:
    return A.resolve_event_time(_parsed(spark, folder, as_of, bank, zone), zone)


def skip_processed(spark: SparkSession, folder: str) -> DataFrame:
    return I.skip_processed(_mail(spark, folder), read_table(spark, folder, "mail_log"),
                            read_table(spark, folder, "bank_txns"))


def dedupe_transactions(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF,
                        bank: str = defaults.BANK_NAME, zone: str = defaults.BANK_ZONE) -> DataFrame:
    parsed = _parsed(spark, folder, as_of, bank, zone)
    fresh = parsed.join(I.logged_ids(read_table(spark, folder, "mail_log")).withColumnRenamed("id", "message_id"),
                        "message_id", "left_anti")
    shared_dir(spark)
    return I.dedupe(fresh.checkpoint(), read_table(spark, folder, "bank_txns"))


def listed_messages(mail: DataFrame, senders: Sequence[str], start: dt.datetime | None, as_of: dt.datetime) -> DataFrame:
    """Raw rows of listed senders received at or after ``start``; the
    filters run before any decoding."""
    rows = mail.where(A.sender_listed("sender", senders))
    if start is not None:
        rows = rows.where(A.received_at("internalDate", as_of) >= F.lit(start).cast("timestamp"))
    return rows


def outcomes_for(mail, log, txns, senders, start, as_of, bank, zone) -> DataFrame:
    """Outcomes of the listed messages.  Messages already in the log are
    split off before any decoding (they are only marked skipped), so only
    new mail is parsed."""
    rows = listed_messages(mail, senders, start, as_of)
    logged = I.logged_ids(log).select("id")
    seen = rows.join(logged, "id", "left_semi").select(
        "id", "ledger_id", A.received_at("internalDate", as_of).alias("received_at")
    ).dropDuplicates(["id"])
    fresh = rows.join(logged, "id", "left_anti")
    judged = I.outcomes(I.compact_messages(fresh, as_of, bank, zone), None, txns)
    skipped = seen.select(
        F.col("id").alias("message_id"), "ledger_id", "received_at",
        F.lit("skipped").alias("status"), F.lit("already processed").alias("reason"),
        F.lit(None).cast("string").alias("snippet"),
        *[F.lit(None).cast(judged.schema[c].dataType).alias(c) for c in I.TXN_FIELDS],
    )
    return judged.unionByName(skipped)


def ingest_outcomes(spark: SparkSession, folder: str, senders: Sequence[str] = defaults.ALERT_SENDERS,
                    as_of: dt.datetime = defaults.AS_OF, bank: str = defaults.BANK_NAME,
                    zone: str = defaults.BANK_ZONE) -> DataFrame:
    res = outcomes_for(_mail(spark, folder), read_table(spark, folder, "mail_log"),
                       read_table(spark, folder, "bank_txns"), senders, None, as_of, bank, zone)
    return res.select("message_id", "ledger_id", "received_at", "status", "reason", "snippet")


def run_report(spark: SparkSession, folder: str, senders: Sequence[str] = defaults.ALERT_SENDERS,
               start: dt.datetime = defaults.INGEST_START, as_of: dt.datetime = defaults.AS_OF,
               bank: str = defaults.BANK_NAME, zone: str = defaults.BANK_ZONE) -> DataFrame:
    res = outcomes_for(_mail(spark, folder), read_table(spark, folder, "mail_log"),
                       read_table(spark, folder, "bank_txns"), senders, start, as_of, bank, zone)
    return I.run_report(res)


def judge_mail(store: TableStore, senders: Sequence[str], start: dt.datetime | None, as_of: dt.datetime,
               bank: str, zone: str, mail: DataFrame | None = None) -> str:
    """Judge every listed message against a store; returns the folder of
    the per-message outcomes (written, so parsing runs once)."""
    results = outcomes_for(
        mail if mail is not None else store.read("mail_messages"), store.read("mail_log"), store.read("bank_txns"),
        senders, start, as_of, bank, zone,
    )
    path = scratch_path(store.spark, "ingest-outcomes")
    results.write.parquet(path)
    return path


def record_outcomes(store: TableStore, results: DataFrame, as_of: dt.datetime) -> None:
    """Append the new transactions, then the message-log writes.  What an
    earlier, stopped attempt already wrote is not written again."""
    txns = store.read("bank_txns")
    store.append("bank_txns", I.append_rows(txns, I.successes(results), store.max_id("bank_txns"), as_of))
    logged = store.read("mail_log").select("message_id")
    store.append("mail_log", I.new_log_rows(results, as_of).join(logged, "message_id", "left_anti"))


def ingest_into(store: TableStore, senders: Sequence[str], start: dt.datetime | None, as_of: dt.datetime,
                bank: str, zone: str, mail: DataFrame | None = None) -> DataFrame:
    """One ingest run against a store: judge every listed message and
    record the outcomes, which are returned."""
    results = store.spark.read.parquet(judge_mail(store, senders, start, as_of, bank, zone, mail))
    record_outcomes(store, results, as_of)
    return results


def _store(spark, folder, root):
    return TableStore(spark, folder, root or scratch_path(spark, "store"))


def ingest_alert_mail(spark: SparkSession, folder: str, root: str | None = None,
                      senders: Sequence[str] = defaults.ALERT_SENDERS, start: dt.datetime = defaults.INGEST_START,
                      as_of: dt.datetime = defaults.AS_OF, bank: str = defaults.BANK_NAME,
                      zone: str = defaults.BANK_ZONE) -> DataFrame:
    """The daily batch ingest; returns the transactions it stored."""
    results = ingest_into(_store(spark, folder, root), senders, start, as_of, bank, zone)
    return I.successes(results).select(*TXN_COLUMNS)


def append_transactions(spark: SparkSession, folder: str, root: str | None = None,
                        senders: Sequence[str] = defaults.ALERT_SENDERS, start: dt.datetime = defaults.INGEST_START,
                        as_of: dt.datetime = defaults.AS_OF, bank: str = defaults.BANK_NAME,
                        zone: str = defaults.BANK_ZONE) -> DataFrame:
    """The transactions table after one ingest run's append."""
    store = _store(spark, folder, root)
    ingest_into(store, senders, start, as_of, bank, zone)
    return store.read("bank_txns").select(*TXN_COLUMNS, "id")


def upsert_message_log(spark: SparkSession, folder: str) -> DataFrame:
    return I.upsert_message_log(read_table(spark, folder, "mail_log"))


def run_report_lines(spark: SparkSession, folder: str, senders: Sequence[str] = defaults.ALERT_SENDERS,
                     start: dt.datetime = defaults.INGEST_START, as_of: dt.datetime = defaults.AS_OF,
                     bank: str = defaults.BANK_NAME, zone: str = defaults.BANK_ZONE) -> DataFrame:
    """One printable detail line per message of the run, times at the bank's zone."""
    res = outcomes_for(_mail(spark, folder), read_table(spark, folder, "mail_log"),
                       read_table(spark, folder, "bank_txns"), senders, start, as_of, bank, zone)
    return I.report_lines(res, zone)
