import datetime as dt
from decimal import Decimal

from ledgerlake.operators import reports


LEDGER_DDL = (
    "id BIGINT, ledger_id BIGINT, entry_date DATE, category STRING, amount DECIMAL(12,2), "
    "final_amount DECIMAL(12,2), time_period STRING, divide_by INT, share_ratio DECIMAL(6,4)"
)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_DDL)


def test_derive_amount_examples(spark):
    rows = [
        (1, 1, dt.date(2026, 1, 1), "x", Decimal("100.00"), None, None, 2, Decimal("0.5")),
        (2, 1, dt.date(2026, 1, 1), "x", Decimal("200.00"), None, None, 0, Decimal("1.0")),
        (3, 1, dt.date(2026, 1, 1), "x", Decimal("150.00"), None, None, 1, None),
        (4, 1, dt.date(2026, 1, 1), "x", Decimal("12000.00"), None, None, 12, Decimal("0.5")),
        (5, 1, dt.date(2026, 1, 1), "x", Decimal("100.00"), None, None, 3, Decimal("0.7")),
        (6, 1, dt.date(2026, 1, 1), "x", Decimal("100.05"), None, None, 2, Decimal("0")),
        (7, 1, dt.date(2026, 1, 1), "x", Decimal("-100.05"), None, None, None, None),
    ]
    out = {r.id: (r.monthly_amount, r.final_amount) for r in reports.derive_amounts(_ledger(spark, rows)).collect()}
    assert out[1] == (Decimal("50.00"), Decimal("25.00"))
    assert out[2] == (Decimal("200.00"), Decimal("200.00"))
    assert out[3] == (Decimal("150.00"), Decimal("150.00"))
    assert out[4] == (Decimal("1000.00"), Decimal("500.00"))
    assert out[5] == (Decimal("33.33"), Decimal("23.33"))
    assert out[6] == (Decimal("50.03"), Decimal("50.03"))
    assert out[7] == (Decimal("-100.05"), Decimal("-100.05"))


def test_compare_periods_absent_other_is_null_and_period_beats_date(spark):
    d = dt.date
    rows = [
        (1, 1, d(2026, 11, 3), "Food", Decimal("10.00"), None, None, 1, None),
        (2, 1, d(2026, 11, 4), " Food ", Decimal("5.00"), Decimal("2.50"), "Nov-2026", 1, None),
        (3, 1, d(2026, 10, 4), "Food", Decimal("7.00"), None, " ", 1, None),
        (4, 1, d(2026, 10, 9), "Rent", Decimal("70.00"), None, "Nov-2026", 1, None),
        (5, 1, d(2026, 11, 9), None, Decimal("1.00"), None, "Dec-2026", 1, None),
        (6, 1, d(2026, 10, 1), "OnlyOther", Decimal("9.00"), None, None, 1, None),
        (7, 2, d(2026, 10, 1), "Food", Decimal("9.00"), None, None, 1, None),
    ]
    out = reports.compare_periods(_ledger(spark, rows), "Nov-2026", "Oct-2026").orderBy("ledger_id", "rank").collect()
    assert [(r.ledger_id, r.rank, r.category, r.total, r["count"], r.other_total) for r in out] == [
        (1, 1, "Rent", Decimal("70.00"), 1, None),
        (1, 2, "Food", Decimal("12.50"), 2, Decimal("7.00")),
    ]
    assert all(r.period_total == Decimal("82.50") for r in out)


def test_history_page_empty_ledger_and_pages(spark):
    d = dt.date
    rows = [(i, 1, d(2026, 11, 1 + i % 20), "c", Decimal("1.00"), None, None, None, None) for i in range(1, 31)]
    rows.append((99, 2, d(2026, 1, 1), "c", Decimal("1.00"), None, None, None, None))
    ledger = _ledger(spark, rows).selectExpr(
        "*", "CAST(NULL AS STRING) entry_text", "CAST(NULL AS STRING) sub_category",
        "CAST(NULL AS STRING) spend_type", "CAST(NULL AS STRING) cadence", "CAST(NULL AS STRING) shared_expense",
        "CAST(NULL AS DECIMAL(12,2)) monthly_amount")
    out = reports.history_page(ledger, "Nov-2026", page=2, size=25).collect()
    one = sorted([r for r in out if r.ledger_id == 1], key=lambda r: r.n)
    assert [r.n for r in one] == [26, 27, 28, 29, 30]
    assert all(r.total == 30 and r.pages == 2 for r in one)
    expected_ids = [r[0] for r in sorted(rows[:30], key=lambda r: (r[2], r[0]))][25:]
    assert [r.id for r in one] == expected_ids
    two = [r for r in out if r.ledger_id == 2]
    assert len(two) == 1 and two[0].n is None and two[0].total == 0 and two[0].pages == 1
    assert one[0].cadence == "O" and one[0].divide_by == 1 and one[0].share_ratio == Decimal("1.0000")
