import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from ledgerlake.operators import ingest as I
from ledgerlake.plans import defaults
from ledgerlake.plans.ingesting import ingest_into
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming import ingest_stream
from ledgerlake.streaming.ingest_stream import start_ingest_stream


def _ids(store):
    return sorted(r.message_id for r in store.read("bank_txns").select("message_id").collect())


def _log(store):
    return {r.message_id: (r.status, r.notes) for r in I.upsert_message_log(store.read("mail_log")).collect()}


def test_stream_out_of_order_files_equal_batch(spark, tiny_dir):
    """The later half of the mail arrives first; the result must not depend
    on it."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    for t in ("bank_txns", "mail_log"):
        shutil.copy(os.path.join(tiny_dir, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    mail = spark.read.parquet(os.path.join(tiny_dir, "mail_messages.parquet"))
    # Made-up re-sent copies: every message again under a new id, received a minute earlier.
    shifted = mail.withColumn("id", F.concat(F.lit("early"), F.col("id"))).withColumn(
        "internalDate", (F.col("internalDate").try_cast("bigint") - 60000).cast("string"))
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    mail.coalesce(1).write.parquet(f"{staging}/late")
    shifted.coalesce(1).write.parquet(f"{staging}/early")
    inbox = os.path.join(src, "mail_messages.parquet")
    os.makedirs(inbox)

    def arrive(part, name):
        f = [p for p in os.listdir(f"{staging}/{part}") if p.endswith(".parquet")][0]
        shutil.copy(f"{staging}/{part}/{f}", os.path.join(inbox, name))

    root = tempfile.mkdtemp(prefix="stream-store-")
    ckpt = os.path.join(root, "_checkpoint")
    arrive("late", "part-1.parquet")
    start_ingest_stream(TableStore(spark, src, root), ckpt).awaitTermination()
    arrive("early", "part-2.parquet")
    start_ingest_stream(TableStore(spark, src, root), ckpt).awaitTermination()
    streamed = _ids(TableStore(spark, src, root))
    batch_store = TableStore(spark, src, tempfile.mkdtemp(prefix="batch-store-"))
    ingest_into(batch_store, defaults.ALERT_SENDERS, None, defaults.AS_OF, defaults.BANK_NAME, defaults.BANK_ZONE)
    assert streamed == _ids(batch_store)
    assert _log(TableStore(spark, src, root)) == _log(batch_store)


def test_small_files_share_a_micro_batch(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    for t in ("bank_txns", "mail_log"):
        shutil.copy(os.path.join(tiny_dir, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    spark.read.parquet(os.path.join(tiny_dir, "mail_messages.parquet")).repartition(5).write.parquet(os.path.join(src, "mail_messages.parquet"))
    store = TableStore(spark, src, tempfile.mkdtemp(prefix="stream-store-"))
    start_ingest_stream(store, f"{store.root}/_checkpoint").awaitTermination()
    assert store.read(ingest_stream.JUDGED).count() == 1


def test_stream_stopped_before_settling(spark, tiny_dir, monkeypatch):
    """A micro-batch that stops after its transactions and log rows are
    written still swaps in earlier messages when it runs again."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    for t in ("bank_txns", "mail_log"):
        shutil.copy(os.path.join(tiny_dir, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    mail = spark.read.parquet(os.path.join(tiny_dir, "mail_messages.parquet"))
    # Made-up re-sent copies, received a minute earlier.
    early = mail.withColumn("id", F.concat(F.lit("early"), F.col("id"))).withColumn(
        "internalDate", (F.col("internalDate").try_cast("bigint") - 60000).cast("string"))
    inbox = os.path.join(src, "mail_messages.parquet")
    mail.coalesce(1).write.parquet(inbox)
    root = tempfile.mkdtemp(prefix="stream-store-")
    ckpt = os.path.join(root, "_checkpoint")
    start_ingest_stream(TableStore(spark, src, root), ckpt).awaitTermination()
    early.coalesce(1).write.mode("append").parquet(inbox)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ingest_stream, "settle_arrival_order", stop)
        with pytest.raises(StreamingQueryException):
            start_ingest_stream(TableStore(spark, src, root), ckpt).awaitTermination()
    start_ingest_stream(TableStore(spark, src, root), ckpt).awaitTermination()
    batch_store = TableStore(spark, src, tempfile.mkdtemp(prefix="batch-store-"))
    ingest_into(batch_store, defaults.ALERT_SENDERS, None, defaults.AS_OF, defaults.BANK_NAME, defaults.BANK_ZONE)
    assert _ids(TableStore(spark, src, root)) == _ids(batch_store)
