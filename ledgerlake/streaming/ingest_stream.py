"""Alert ingest as a Structured Streaming job.

The exported mailbox is read as a file stream; every micro-batch runs the
same judgement as the batch ingest (``plans.ingesting.ingest_into``)
against the stored transactions and message log, appending transactions
before their log rows.  State is those two tables, kept for ever: there is
no watermark, so a late alert is dated from its body and never dropped.

Restarts resume from the streaming checkpoint.  The outcomes of a micro-batch
are written and listed before they are acted on.  A micro-batch replayed after
a crash takes the listed outcomes and repeats every step, each of which
skips what is already stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as I
from ..plans import defaults
from ..plans.ingesting import TXN_COLUMNS, judge_mail, record_outcomes
from ..session import scratch_path
from ..sources.store import TableStore
from ..sources.tables import table_path


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a directory or a glob; a table stored as
    a single file is read through a glob matching only that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return path[:-1] + "[" + path[-1] + "]"
    return path


ACCEPTED = "stream_accepted"
ACCEPTED_SCHEMA = "message_id string, ledger_id bigint, received_at timestamp"
#: New mail that one micro-batch takes.  Each one reads the stored tables, so mail in many small files should not make many of them.
BATCH_BYTES = 1 << 30
#: Where the outcomes of each micro-batch are.
JUDGED = "stream_judged"
JUDGED_SCHEMA = "checkpoint string, epoch bigint, outcomes string"


def settle_arrival_order(store: TableStore, results: DataFrame, as_of: dt.datetime, epoch: int = 0) -> None:
    """Keep the outcome equal to handling messages in (received time,
    message id) order whatever the micro-batch boundaries.

    A message judged a duplicate of a transaction that an earlier
    micro-batch accepted, but received before it, is the true winner: the
    later one is removed from the transactions, the earlier one stored in
    its place, and both get a message-log write, as do other duplicates of
    the removed one.  These writes are dated a few microseconds after ``as_of``, later with
    every micro-batch, so that they replace the earlier ones.  Accepted messages are
    remembered in a small state table (id and receive time only)."""
    spark = store.spark
    accepted = store.read_or_empty(ACCEPTED, ACCEPTED_SCHEMA)
    dups = results.where(F.col("reason").startswith("duplicate of ")).withColumn(
        "dup_of", F.expr("substring(reason, 14)"))
    earlier = dups.alias("d").join(accepted.alias("a"), F.col("d.dup_of") == F.col("a.message_id")).where(
        F.struct(F.col("d.received_at"), F.col("d.message_id")) < F.struct(F.col("a.received_at"), F.col("a.message_id"))
    )
    swaps = earlier.groupBy(F.col("a.message_id").alias("loser")).agg(
        F.min_by(F.col("d.message_id"), F.struct(F.col("d.received_at"), F.col("d.message_id"))).alias("winner")
    )
    path = scratch_path(spark, "stream-swaps")
    swaps.write.parquet(path)
    swaps = spark.read.parquet(path)
    if not swaps.isEmpty():
        txns = store.read("bank_txns")
        kept = txns.join(swaps.select(F.col("loser").alias("message_id")), "message_id", "left_anti")
        winners = results.join(swaps.select(F.col("winner").alias("message_id"), "loser"), "message_id")
        fresh = I.append_rows(kept, winners.select("message_id", "ledger_id", *I.TXN_FIELDS),
                              store.max_id("bank_txns"), as_of)
        rewritten = kept.unionByName(fresh.select(*kept.columns))
        tmp = scratch_path(spark, "stream-txns")
        rewritten.write.parquet(tmp)
        store.replace("bank_txns", spark.read.parquet(tmp))
        at = F.lit(as_of + dt.timedelta(microseconds=epoch + 1)).cast("timestamp")
        note = F.concat(F.lit("duplicate of "), F.col("winner"))
        pairs = winners.select("ledger_id", "loser", F.col("message_id").alias("winner"))
        log = store.read("mail_log").withColumn("loser", F.expr("substring(notes, 14)")).where(F.col("notes").startswith("duplicate of "))
        others = log.select("message_id", "loser").join(pairs, "loser").where("message_id != winner").distinct()
        log_rows = (
            pairs.select(F.col("winner").alias("message_id"), "ledger_id", F.lit("success").alias("status"), F.lit(None).cast("string").alias("notes"))
            .unionByName(pairs.select(F.col("loser").alias("message_id"), "ledger_id", F.lit("skipped").alias("status"), note.alias("notes")))
            .unionByName(others.select("message_id", "ledger_id", F.lit("skipped").alias("status"), note.alias("notes")))
        )
        store.append("mail_log", log_rows.withColumn("processed_at", at))
        newly = winners.select("message_id", "ledger_id", "received_at")
    else:
        newly = spark.createDataFrame([], ACCEPTED_SCHEMA)
    ok = results.where(F.col("status") == "success").select("message_id", "ledger_id", "received_at")
    store.append_new(ACCEPTED, ok.unionByName(newly))


def start_ingest_stream(
    store: TableStore,
    checkpoint: str,
    senders: Sequence[str] = defaults.ALERT_SENDERS,
    as_of: dt.datetime = defaults.AS_OF,
    bank: str = defaults.BANK_NAME,
    zone: str = defaults.BANK_ZONE,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``.

    A micro-batch takes ``files_per_trigger`` new files, or, if that is not given, files of ``BATCH_BYTES`` in all.
    """
    spark = store.spark
    source = table_path(store.source, "mail_messages")
    schema = spark.read.parquet(source).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    messages = spark.readStream.schema(schema).option(*limit).parquet(_stream_path(spark, source))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        own = (F.col("checkpoint") == checkpoint) & (F.col("epoch") == epoch_id)
        judged = store.read_or_empty(JUDGED, JUDGED_SCHEMA).where(own).first()
        path = judged["outcomes"] if judged else judge_mail(store, senders, None, as_of, bank, zone, mail=batch)
        if not judged:
            store.append_new(JUDGED, spark.createDataFrame([(checkpoint, epoch_id, path)], JUDGED_SCHEMA))
        results = spark.read.parquet(path)
        record_outcomes(store, results, as_of)
        settle_arrival_order(store, results, as_of, epoch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_alert_ingest(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    checkpoint: str | None = None,
    senders: Sequence[str] = defaults.ALERT_SENDERS,
    as_of: dt.datetime = defaults.AS_OF,
    bank: str = defaults.BANK_NAME,
    zone: str = defaults.BANK_ZONE,
) -> DataFrame:
    """Consume everything available and return the transactions table."""
    root = root or scratch_path(spark, "stream-store")
    store = TableStore(spark, folder, root)
    query = start_ingest_stream(store, checkpoint or f"{root}/_checkpoint", senders, as_of, bank, zone)
    query.awaitTermination()
    return store.read("bank_txns").select(*TXN_COLUMNS)
