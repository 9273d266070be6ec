"""Request-log merges on small hand-made logs.  Request ids, bodies and
amounts are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal as D

from ledgerlake.operators import history as H
from ledgerlake.operators import review_edits as RE
from ledgerlake.operators import shared_edits as SE

LOG_DDL = ("request_id STRING, ledger_id BIGINT, seq BIGINT, sent_at TIMESTAMP, action STRING, batch_id BIGINT, "
           "target_id BIGINT, body STRING")
T0 = dt.datetime(2026, 12, 1)


def log(spark, rows):
    out = []
    for i, (action, target, body, *rest) in enumerate(rows):
        batch = rest[0] if rest else None
        ledger = rest[1] if len(rest) > 1 else 1
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        out.append((f"r{i}", ledger, i + 1, T0 + dt.timedelta(minutes=i), action, batch, target, text))
    return spark.createDataFrame(out, LOG_DDL)


def test_validate_and_amortize(spark):
    reqs = log(spark, [
        ("history.create", None, {"entry_date": "2026-12-15", "entry_text": " Insurance ", "amount": "12000",
                                  "cadence": "A", "divide_by": 12, "shared_expense": " y", "share_ratio": 0.5}),
        ("history.create", None, {"entry_date": "2026-12-15", "entry_text": "x", "amount": "10", "cadence": "A", "divide_by": 1}),
        ("history.create", None, {"entry_date": "2026-12-15", "entry_text": "x", "amount": "10", "cadence": "O", "divide_by": 3}),
        ("history.create", None, {"entry_date": "15/12/2026", "entry_text": "x", "amount": "10"}),
        ("history.create", None, {"entry_date": "2026-12-15", "entry_text": "x", "amount": "12,50x"}),
        ("history.create", None, {"entry_date": "2026-12-15", "entry_text": "  ", "amount": "1"}),
        ("history.create", None, {"entry_text": "x", "amount": "1"}),
        ("recurring.create", None, {"entry_text": "Rent", "amount": "-3", "active": False}),
        ("history.create", None, None),
    ])
    v = {r.request_id: r for r in H.validate_entries(reqs).collect()}
    assert v["r0"].valid and v["r0"].entry_text == "Insurance" and v["r0"].shared_expense == "Y"
    assert (v["r3"].reject_reason, v["r4"].reject_reason, v["r5"].reject_reason, v["r6"].reject_reason) == (
        "bad_date", "bad_amount", "missing_text", "missing_date")
    assert v["r7"].valid and v["r7"].amount == D("-3.00") and v["r7"].active is False
    assert v["r8"].reject_reason == "missing_text"
    rows = H.amortize_entries(H.validate_entries(reqs)).collect()
    spread = sorted((r.k, r.entry_date) for r in rows if r.request_id == "r0")
    assert spread[0] == (0, dt.date(2026, 12, 15)) and spread[1] == (1, dt.date(2027, 1, 1))
    assert spread[-1] == (11, dt.date(2027, 11, 1)) and len(spread) == 12
    first = [r for r in rows if r.request_id == "r0"][0]
    assert (first.amount, first.monthly_amount, first.final_amount) == (D("12000.00"), D("1000.00"), D("500.00"))
    assert len([r for r in rows if r.request_id in ("r1", "r2")]) == 2


def test_long_annual_spreads(spark):
    entry = {"entry_date": "2026-12-15", "entry_text": "x", "amount": "10", "cadence": "A"}
    checked = H.validate_entries(log(spark, [("history.create", None, entry | {"divide_by": n}) for n in (1201, 2_000_000_000)]))
    assert checked.where("valid").count() == 2
    last = {r.request_id: r["max(entry_date)"] for r in H.amortize_entries(checked).groupBy("request_id").agg({"entry_date": "max"}).collect()}
    assert last == {"r0": dt.date(2126, 12, 1), "r1": dt.date(9999, 12, 1)}


LEDGER_DDL = (
    "id BIGINT, ledger_id BIGINT, entry_date DATE, entry_text STRING, category STRING, sub_category STRING, "
    "spend_type STRING, amount DECIMAL(12,2), merchant STRING, vpa STRING, upi_ref STRING, time_period STRING, "
    "cadence STRING, divide_by INT, monthly_amount DECIMAL(12,2), shared_expense STRING, share_ratio DECIMAL(6,4), "
    "final_amount DECIMAL(12,2), exclude_from_training BOOLEAN, created_at TIMESTAMP"
)


def _row(i, day, text, period, amount="300.00"):
    return (i, 1, day, text, "Ins", "Life", "Expense", D(amount), None, None, None, period, "O", 1, D(amount), "N",
            None, D(amount), False, None)


def test_history_edit_and_reamortize(spark):
    ledger = spark.createDataFrame([
        _row(1, dt.date(2026, 5, 1), "Policy", "May-2026"),
        _row(2, dt.date(2026, 6, 1), "Policy", "Jun-2026"),
        _row(3, dt.date(2026, 7, 1), "Policy", "Jul-2026"),
        _row(4, dt.date(2027, 5, 1), "Policy", "May-2027"),
        _row(5, dt.date(2026, 6, 1), "Other", "Jun-2026"),
    ], LEDGER_DDL)
    reqs = log(spark, [
        ("history.update", 1, {"category": " Insurance ", "cadence": "O"}),
        ("history.update", 1, {"category": "Insurance", "cadence": "A", "divide_by": 3, "share_ratio": 0.5}),
        ("history.update", 9, {"cadence": "O"}),
        ("history.update", 5, {"amount": "abc"}),
    ])
    edited, rejected = H.history_edits(ledger, reqs)
    e = edited.collect()
    assert len(e) == 1 and e[0].id == 1 and e[0].request_id == "r1"
    assert (e[0].monthly_amount, e[0].final_amount, e[0].time_period, e[0].amount) == (D("100.00"), D("50.00"), None, D("300.00"))
    assert sorted(r.reason for r in rejected.collect()) == ["bad_amount", "not_found"]
    changes, _ = H.reamortize_entries(ledger, reqs)
    c = sorted((r.change, r.k, r.removed_id, r.entry_date) for r in changes.collect())
    assert c == [("added", 1, None, dt.date(2026, 6, 1)), ("added", 2, None, dt.date(2026, 7, 1)),
                 ("removed", None, 2, dt.date(2026, 6, 1)), ("removed", None, 3, dt.date(2026, 7, 1))]
    added = [r for r in changes.collect() if r.change == "added"]
    assert all(r.amount == D("100.00") for r in added)


BATCH_DDL = "id BIGINT, ledger_id BIGINT, row_count INT, status STRING, created_at TIMESTAMP, completed_at TIMESTAMP"
ITEM_DDL = (
    "batch_id BIGINT, transaction_id BIGINT, ledger_id BIGINT, pred_category STRING, pred_subcategory STRING, "
    "pred_type STRING, pred_confidence DOUBLE, pred_source STRING, category STRING, subcategory STRING, type STRING, "
    "amount DECIMAL(12,2), cadence STRING, divide_by INT, shared_expense STRING, share_ratio DECIMAL(6,4)"
)


def test_batch_commands_and_items(spark):
    batches = spark.createDataFrame([
        (1, 1, 2, "pending", T0, None), (2, 1, 1, "complete", T0, T0), (3, 1, 1, "reviewed", T0, None),
    ], BATCH_DDL)
    items = spark.createDataFrame([
        (1, 10, 1, "Food", "Dining", "Expense", 0.9, "rule", "Food", "Dining", "Expense", None, "O", 1, "N", D("1")),
        (1, 11, 1, "Food", "Dining", "Expense", 0.9, "rule", "Food", "Dining", "Expense", None, "O", 1, "N", D("1")),
        (3, 12, 1, "Food", "Dining", "Expense", 0.9, "rule", None, None, None, None, None, None, None, None),
    ], ITEM_DDL)
    reqs = log(spark, [
        ("batch.review", None, None, 1), ("batch.review", None, None, 1), ("batch.review", None, None, 2),
        ("batch.delete", None, None, 3), ("batch.review", None, None, 3), ("batch.delete", None, None, 9),
    ])
    got = {r.request_id: (r.result, r.status_after) for r in RE.batch_commands(batches, reqs).collect()}
    assert got == {"r0": ("applied", "reviewed"), "r1": ("unchanged", "reviewed"), "r2": ("rejected_complete", "complete"),
                   "r3": ("applied", "deleted"), "r4": ("not_found", None), "r5": ("not_found", None)}
    edits = log(spark, [
        ("item.update", 10, {"category": " Travel ", "shared_expense": "yes", "divide_by": 0, "amount": "12.345"}, 1),
        ("item.update", 10, {"category": "Later"}, 1),
        ("item.update", 99, {"category": "X"}, 1),
    ])
    after, rejected = RE.item_edits(items, edits)
    a = {r.transaction_id: r for r in after.collect()}
    assert a[10].category == "Later" and a[10].subcategory == "" and a[10].cadence == "O" and a[10].shared_expense == "N"
    assert a[11].category == "Food" and [r.request_id for r in rejected.collect()] == ["r2"]
    removals = log(spark, [("item.delete", 10, "{}", 1), ("item.delete", 10, "{}", 1), ("item.delete", 11, "{}", 1)])
    ex0 = spark.createDataFrame([(11, 1, T0, "other")], "transaction_id BIGINT, ledger_id BIGINT, excluded_at TIMESTAMP, reason STRING")
    ex, items_after, batches_after, rej = RE.item_removals(items, batches, ex0, removals)
    assert sorted((r.transaction_id, r.reason) for r in ex.collect()) == [(10, "user_deleted"), (11, "other")]
    assert sorted(r.transaction_id for r in items_after.collect()) == [12]
    assert {r.id: r.row_count for r in batches_after.collect()}[1] == 0
    assert [r.request_id for r in rej.collect()] == ["r1"]


SPLIT_DDL = (
    "id BIGINT, ledger_id BIGINT, history_id BIGINT, paid_by STRING, owed_by STRING, amount DECIMAL(12,2), "
    "monthly_amount DECIMAL(12,2), share_ratio DECIMAL(6,4), share_a DECIMAL(12,2), share_b DECIMAL(12,2), "
    "balance DECIMAL(12,2), entry_date DATE, merchant STRING, category STRING, subcategory STRING, entry_text STRING, "
    "settled BOOLEAN, settled_at TIMESTAMP, is_manual BOOLEAN, is_payment BOOLEAN, is_ignored BOOLEAN, created_at TIMESTAMP"
)


def test_shared_edits_payments_and_entries(spark):
    split = spark.createDataFrame([
        (1, 1, None, "A", "B", D("100"), D("100"), D("0.7"), D("70"), D("30"), D("30"), dt.date(2026, 5, 1), None, None,
         None, None, False, None, True, False, False, None),
        (2, 1, None, "A", "B", D("100"), None, D("0.7"), D("70"), D("30"), D("30"), dt.date(2026, 5, 1), None, None,
         None, None, True, T0, True, False, False, None),
    ], SPLIT_DDL)
    reqs = log(spark, [
        ("shared.update", 1, {"settled": "yes", "paid_by": " B "}),
        ("shared.update", 1, {"share_ratio": 0.5}),
        ("shared.update", 1, {"share_ratio": 1.5}),
        ("shared.update", 1, {}),
        ("shared.delete", 2, None),
        ("shared.update", 2, {"settled": False}),
    ])
    final, rejected = SE.apply_shared_edits(split, reqs)
    f = {r.id: r for r in final.collect()}
    assert (f[1].paid_by, f[1].share_ratio, f[1].settled, f[1].settled_at) == ("B", D("0.5000"), True, T0)
    assert (f[1].share_a, f[1].share_b, f[1].balance) == (D("50.00"), D("50.00"), D("50.00"))
    assert f[2].deleted is True
    assert sorted(r.reason for r in rejected.collect()) == ["deleted", "invalid", "no_fields"]
    pay = log(spark, [
        ("shared.payment", None, {"entry_date": "2026-12-01", "paid_by": "A", "amount": "50", "note": " cash "}),
        ("shared.payment", None, {"entry_date": "2026-12-01", "paid_by": "A", "owed_by": "A", "amount": "50"}),
        ("shared.payment", None, {"entry_date": "2026-12-01", "paid_by": "C", "amount": "50"}),
        ("shared.payment", None, {"entry_date": "", "paid_by": "A", "amount": "50"}),
        ("shared.payment", None, {"entry_date": "2026-12-01", "paid_by": "B", "amount": "-1"}),
    ])
    p = {r.request_id: r for r in SE.record_payments(pay).collect()}
    assert p["r0"].valid and p["r0"].owed_by == "B" and p["r0"].balance == D("50.00") and p["r0"].entry_text == "cash"
    assert [p[k].reject_reason for k in ("r1", "r2", "r3", "r4")] == ["same_party", "bad_payer", "missing_date", "bad_amount"]
    entries = log(spark, [
        ("shared.create", None, [{"entry_date": "2026-12-01", "monthly_amount": "100", "share_ratio": 0.001},
                                 {"entry_date": "2026-12-02", "monthly_amount": 10, "paid_by": "B", "settled": "Yes"}]),
        ("shared.create", None, [{"entry_date": "2026-12-01", "monthly_amount": "100"}, {"entry_date": "2026-12-01"}]),
        ("shared.create", None, {"entry_date": "2026-12-01", "monthly_amount": "100", "owed_by": "Z"}),
    ])
    accepted, rejected = SE.add_shared_entries(entries)
    a = {(r.request_id, r.entry_no): r for r in accepted.collect()}
    assert set(a) == {("r0", 1), ("r0", 2), ("r2", 1)}
    assert a[("r0", 1)].share_ratio == D("0.0100") and a[("r0", 2)].settled is True and a[("r0", 2)].balance == D("7.00")
    assert a[("r2", 1)].share_ratio == D("0.7000") and a[("r2", 1)].owed_by == "B"
    assert [(r.request_id, r.first_bad_entry) for r in rejected.collect()] == [("r1", 2)]


def test_no_number_ends_a_job(spark):
    """Requests with numbers beyond their columns, made up for the test: each is rejected, the others pass."""
    import json

    from ledgerlake.operators import history, requests, shared_edits

    odd = [{"amount": 1e12}, {"amount": "NaN"}, {"amount": "12f"}, {"share_ratio": 150}, {"divide_by": 1e10}, {"divide_by": 5e6, "cadence": "A"}, {"amount": 1e300}]
    good = {"entry_text": "tea", "entry_date": "2026-11-02", "amount": 12.5, "monthly_amount": 3, "paid_by": "A"}
    actions = ("history.create", "recurring.create", "history.update", "item.update", "shared.create", "shared.payment")
    rows = [
        (f"{a}-{i}", 1, i, None, a, 5, i, json.dumps(good | extra))
        for a in actions for i, extra in enumerate([{}, *odd])
    ]
    log = spark.createDataFrame(rows, "request_id string, ledger_id long, seq long, sent_at timestamp, action string, batch_id long, target_id long, body string")
    checked = {r.request_id: (r.valid, r.amount) for r in history.validate_entries(log).collect()}
    for a in actions[:2]:
        # A long annual spread is valid: any divisor from 1 on is.
        assert [checked[f"{a}-{i}"][0] for i in range(8)] == [i in (0, 6) for i in range(8)]
    spread = history.amortize_entries(history.validate_entries(log)).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in spread} == {"history.create-0": 1, "history.create-6": (9999 - 2026) * 12 + 2}
    assert {r.request_id: r.valid for r in shared_edits.record_payments(log).collect()} == {
        f"shared.payment-{i}": i in (0, 4, 5, 6) for i in range(8)}
    assert len(shared_edits.add_shared_entries(log)[0].collect()) == 8
    fits = log.where("action = 'item.update'").select("seq", requests.has_fitting_numbers().alias("fits")).collect()
    assert {r.seq for r in fits if r.fits} == {0, 2, 3, 6}
