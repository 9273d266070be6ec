"""The whole request log in order: each request acts on what those before it left."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from ledgerlake.plans.replaying import replay_into
from ledgerlake.sources.store import TableStore

from .test_edits import BATCH_DDL, ITEM_DDL, LEDGER_DDL, T0, _row, log

SPLIT_DDL = (
    "id BIGINT, ledger_id BIGINT, history_id BIGINT, paid_by STRING, owed_by STRING, amount DECIMAL(12,2), monthly_amount DECIMAL(12,2), "
    "share_ratio DECIMAL(6,4), share_a DECIMAL(12,2), share_b DECIMAL(12,2), balance DECIMAL(12,2), entry_date DATE, merchant STRING, category STRING, "
    "subcategory STRING, entry_text STRING, settled BOOLEAN, settled_at TIMESTAMP, is_manual BOOLEAN, is_payment BOOLEAN, is_ignored BOOLEAN, created_at TIMESTAMP"
)
TXN_DDL = "id BIGINT, date TIMESTAMP, raw_entry STRING, merchant STRING, vpa STRING, upi_ref STRING, amount DECIMAL(12,2)"
DEFS_DDL = (
    "id BIGINT, ledger_id BIGINT, entry_text STRING, merchant STRING, amount DECIMAL(12,2), category STRING, sub_category STRING, spend_type STRING, cadence STRING, "
    "divide_by INT, shared_expense STRING, share_ratio DECIMAL(6,4), active BOOLEAN, last_generated DATE, created_at TIMESTAMP"
)


def test_requests_apply_in_order(spark):
    # All rows and requests are made up.
    day = dt.date(2026, 5, 1)
    item = lambda batch, txn: (batch, txn, 1, "Food", "Dining", "Expense", 0.9, "rule", "Food", "Dining", "Expense", None, "O", 1, "N", D("1"))
    mirror = lambda i, row: (i, 1, row, "A", "B", D(300), D(300), D("0.5"), D(150), D(150), D(150), day, None, None, None, "x", False, None, False, False, False, None)
    requests = [
        ("batch.complete", None, None, 1),  # not reviewed yet
        ("item.update", 10, {"category": "First"}, 1),
        ("item.update", 10, {"category": "Bad", "amount": 1e12}, 1),
        ("batch.review", None, None, 1),
        ("item.delete", 11, None, 1),
        ("batch.complete", None, None, 1),
        ("item.update", 10, {"category": "Late"}, 1),
        ("batch.delete", None, None, 1),  # complete by now
        ("batch.delete", None, None, 2),
        ("batch.review", None, None, 2),
        ("history.create", None, {"entry_date": "2026-06-05", "entry_text": "Policy", "amount": 9}),
        ("history.update", 2, {"amount": 500, "time_period": "Jun-2026"}),
        ("history.update", 1, {"cadence": "A", "divide_by": 3, "time_period": "May-2026"}),
        ("history.update", 2, {"cadence": "A", "divide_by": 12}),  # replaced by now
        ("history.create", None, {"entry_date": "2026-06-06", "entry_text": "Policy", "amount": 7}),
        ("history.update", 4, {"amount": 80}),
        ("history.update", 4, {"category": "Drinks"}),
        ("history.update", 5, {"category": "Gone"}),
        ("history.delete", 5, None),
        ("history.update", 5, {"category": "Back"}),
        ("shared.update", 100, {"share_ratio": 0.3, "paid_by": "B"}),
        ("history.update", 6, {"shared_expense": "Y", "share_ratio": 0.6}),
        ("shared.update", 100, {"settled": True}),
        ("history.update", 7, {"shared_expense": "N"}),
        ("history.update", 7, {"shared_expense": "Y"}),
        ("shared.update", 101, {"paid_by": "B"}),  # that mirror is gone
        ("shared.payment", None, {"entry_date": "2026-06-05", "paid_by": "B", "amount": 5}),
    ]
    tables = {
        "edit_requests": log(spark, requests),
        "review_batches": spark.createDataFrame([(1, 1, 2, "pending", T0, None), (2, 1, 1, "pending", T0, None), (3, 1, 1, "reviewed", T0, None)], BATCH_DDL),
        "review_items": spark.createDataFrame([item(1, 10), item(1, 11), item(2, 12), item(3, 13)], ITEM_DDL),
        "txn_exclusions": spark.createDataFrame([], "transaction_id BIGINT, ledger_id BIGINT, excluded_at TIMESTAMP, reason STRING"),
        "bank_txns": spark.createDataFrame([(i, T0, f"txn {i}", None, None, None, D(i)) for i in range(10, 14)], TXN_DDL),
        "ledger_entries": spark.createDataFrame([
            _row(1, day, "Policy", "May-2026"), _row(2, dt.date(2026, 6, 1), "Policy", "Jun-2026"), _row(3, dt.date(2026, 7, 1), "Policy", "Jul-2026"),
            *(_row(i, day, text, "May-2026") for i, text in ((4, "Tea"), (5, "Bus"), (6, "Gym"), (7, "Rent"), (8, "Untouched")))], LEDGER_DDL),
        "split_entries": spark.createDataFrame([mirror(100, 6), mirror(101, 7), mirror(102, 3)], SPLIT_DDL),
        "recurring_defs": spark.createDataFrame([], DEFS_DDL),
    }
    folder = tempfile.mkdtemp(prefix="replay-")
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    store = TableStore(spark, folder, tempfile.mkdtemp(prefix="replay-store-"))
    counts = {r.table: r.rows for r in replay_into(store).collect()}
    assert counts == {"review_batches": 2, "review_items": 2, "txn_exclusions": 1, "ledger_entries": 9, "split_entries": 3, "recurring_defs": 0}

    assert {(r.id, r.status, r.row_count) for r in store.read("review_batches").collect()} == {(1, "complete", 1), (3, "reviewed", 1)}
    assert {(r.transaction_id, r.category) for r in store.read("review_items").collect()} == {(10, "Late"), (13, "Food")}
    assert [r.transaction_id for r in store.read("txn_exclusions").collect()] == [11]
    ledger = store.read("ledger_entries").collect()
    assert len({r.id for r in ledger}) == len(ledger)
    assert sorted((r.entry_text, str(r.entry_date), r.amount, r.category or "") for r in ledger) == [
        ("Gym", "2026-05-01", D(300), ""), ("Policy", "2026-05-01", D(300), ""), ("Policy", "2026-06-01", D(100), ""), ("Policy", "2026-06-06", D(7), ""),
        ("Policy", "2026-07-01", D(100), ""), ("Rent", "2026-05-01", D(300), ""), ("Tea", "2026-05-01", D(80), "Drinks"), ("Untouched", "2026-05-01", D(300), "Ins"),
        ("txn 10", str(T0.date()), D(10), "First"),
    ]
    split = {r.history_id: r for r in store.read("split_entries").collect()}
    assert (split[6].id, split[6].paid_by, split[6].share_ratio, split[6].settled) == (100, "B", D("0.6"), True)
    assert split[7].id > 102 and (split[7].paid_by, split[7].share_ratio) == ("A", D(1))
    assert split[None].is_payment


