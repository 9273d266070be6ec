"""Apply the whole request log as the single requests would have been applied, in order of ``seq``.

Each table's last state is worked out first and then written once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import replay as P
from ..operators import review_edits as RE
from ..operators import shared as S
from ..operators import shared_edits as SE
from ..operators.ingest import with_new_ids
from ..session import scratch_path
from ..sources.store import TableStore
from . import defaults

TABLES = ("review_batches", "review_items", "txn_exclusions", "ledger_entries", "split_entries", "recurring_defs")


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"replay-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _review(store: TableStore, log: DataFrame, zone: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Batches, items and exclusions after the log, and the ledger rows that completed batches post.

    A batch posts its items as they were when it was completed; later edits only change the items.
    """
    batches, items, exclusions = (store.read(t) for t in TABLES[:3])
    fates = _kept(P.batch_fates(batches, log), "fates")
    wanted = _kept(P.item_requests(log, fates), "item-requests")
    alive = items.join(fates.where("deleted is not null").select("batch_id"), "batch_id", "left_anti").select(*items.columns)

    def after(requests: DataFrame):
        return RE.item_removals(RE.item_edits(items, requests)[0], batches, exclusions, requests)

    excluded, _, counted, _ = after(wanted)
    _, left, _, _ = RE.item_removals(RE.item_edits(alive, wanted)[0], batches, exclusions, wanted)
    done = fates.where("completed is not null").select("batch_id", "completed.seq", "completed.sent_at")
    completing = batches.join(done.select(F.col("batch_id").alias("id")), "id", "left_semi").withColumn("status", F.lit("reviewed"))
    posted = RE.completion_rows(completing, after(wanted.where("posted"))[1], store.read("bank_txns"), zone)
    posted = posted.join(done, "batch_id").withColumn("k", F.col("transaction_id"))
    return {"review_batches": P.batches_after(counted, fates), "review_items": left, "txn_exclusions": excluded}, posted


def _shared(split: DataFrame, log: DataFrame, edits: DataFrame, last: DataFrame, removed: DataFrame, scope: dt.date) -> tuple[DataFrame, DataFrame]:
    """(shared rows after the log, changes whose new mirrors are still to be added).

    An edit of a ledger row overwrites the mirror's amounts and ratio.  So edits of a mirror count either before or after the last edit of its ledger row.
    """
    synced = last.select(F.col("id").alias("history_id"), F.col("seq").alias("synced"))
    mirrors = split.join(synced, "history_id").select(F.col("id").alias("target_id"), "ledger_id", "history_id", "synced")
    requests = log.where(F.col("action").isin("shared.update", "shared.delete"))
    ends = (
        mirrors.join(edits.where(F.coalesce("shared_expense", F.lit("")) != "Y").select(F.col("id").alias("history_id"), "seq"), "history_id").select("target_id", "synced", "seq")
        .union(mirrors.join(requests.where("action = 'shared.delete'"), ["target_id", "ledger_id"]).select("target_id", "synced", "seq"))
    )
    # Gone before the last edit, which then makes a new mirror or none.
    lost = ends.where("seq < synced").select(F.col("target_id").alias("id")).distinct()
    split = split.join(removed.withColumnRenamed("id", "history_id"), "history_id", "left_anti").join(lost, "id", "left_anti").select(*split.columns)
    ordered = _kept(requests.join(mirrors.select("target_id", "synced"), "target_id", "left").withColumn("early", F.coalesce(F.col("seq") < F.col("synced"), F.lit(False))), "shared-requests")
    split = _kept(SE.with_shared_edits(split, SE.apply_shared_edits(split, ordered.where("early"))[0]), "split-before")
    changes = _kept(SE.sync_shared(last.join(removed, "id", "left_anti"), split, scope), "mirror-changes")
    split = _kept(SE.with_synced_mirrors(split, changes), "split-synced")
    return SE.with_shared_edits(split, SE.apply_shared_edits(split, ordered.where("not early"))[0]), changes


def replay_into(store: TableStore, as_of: dt.datetime = defaults.AS_OF, zone: str = defaults.BANK_ZONE,
                scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    """Apply every request of the log to the store.  Returns (table, rows) afterwards.

    Requests name rows by the ids that were stored when the log began; one for any other id finds nothing.
    """
    log = _kept(store.read("edit_requests").dropDuplicates(["request_id"]), "log")
    ledger, split = store.read("ledger_entries"), store.read("split_entries")
    tables, posted = _review(store, log, zone)

    edits, played = P.play_ledger_requests(ledger, log)
    played = _kept(played, "played")
    edits = _kept(P.timeline(ledger, edits, played), "edits")
    last = edits.groupBy("id").agg(F.max_by(F.struct(*(c for c in edits.columns if c != "id")), "seq").alias("e")).select("id", "e.*")
    replaced = P.replaced_periods(edits)
    named = played.where("request_id is null").select(F.col("target_id").alias("id"), "gone")
    cleared = ledger.join(replaced, ["ledger_id", "entry_text", "time_period"], "left_semi").select("id").join(named, "id", "left_anti")
    removed = _kept(named.where("gone").select("id").union(cleared), "removed")

    sent = log.select("request_id", "seq", "sent_at")
    created = H.amortize_entries(H.validate_entries(log)).join(sent, "request_id")
    added = P.spread_rows(edits).join(sent.select("seq", "sent_at"), "seq")
    shape = ["seq", "k", "sent_at", *(c for c in H.LEDGER_COLUMNS if c not in ("id", "created_at"))]
    rows = posted.select(*shape).unionByName(created.select(*(c for c in created.columns if c in shape)), allowMissingColumns=True).unionByName(added.select(*shape))
    rows = rows.join(replaced, ["ledger_id", "entry_text", "time_period"], "left").where("replaced_seq is null or replaced_seq <= seq").select(*shape)
    rows = _kept(with_new_ids(rows, store.max_id("ledger_entries"), ["seq", "k"]).withColumnRenamed("sent_at", "created_at"), "new-rows")

    cols = ledger.columns
    changed = ledger.join(last.select("id"), "id", "left_anti").select(*cols).unionByName(last.select(*cols)).join(removed, "id", "left_anti")
    tables["ledger_entries"] = changed.select(*cols).unionByName(rows.select(*cols))

    shared, changes = _shared(split, log, edits, last, removed, scope)
    new = [SE.inserted_mirrors(changes, as_of), S.new_mirrors(rows, scope, as_of), SE.manual_rows(SE.add_shared_entries(log)[0]), SE.payment_rows(SE.record_payments(log))]
    more = new[0]
    for part in new[1:]:
        more = more.unionByName(part, allowMissingColumns=True)
    more = with_new_ids(more, store.max_id("split_entries"), ["history_id", "request_id", "entry_no"])
    tables["split_entries"] = shared.select(*split.columns).unionByName(more.select(*split.columns))

    defs = store.read("recurring_defs")
    tables["recurring_defs"] = RE.merged_definitions(defs, _kept(RE.recurring_changes(defs, log), "recurring"), store.max_id("recurring_defs"))
    # All results are complete before the first table changes.
    for name, rows in {name: _kept(rows, name) for name, rows in tables.items()}.items():
        store.replace(name, rows)
    return store.spark.createDataFrame([(t, store.read(t).count()) for t in TABLES], "table string, rows bigint")


def replay_edit_requests(spark: SparkSession, folder: str, root: str | None = None, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return replay_into(TableStore(spark, folder, root or scratch_path(spark, "replay-store")), as_of)
