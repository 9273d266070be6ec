import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import recurring, shared

SPLIT_DDL = (
    "id BIGINT, ledger_id BIGINT, entry_date DATE, paid_by STRING, owed_by STRING, amount DECIMAL(12,2), "
    "monthly_amount DECIMAL(12,2), share_ratio DECIMAL(6,4), share_a DECIMAL(12,2), share_b DECIMAL(12,2), "
    "balance DECIMAL(12,2), merchant STRING, settled BOOLEAN, is_payment BOOLEAN, is_ignored BOOLEAN"
)


def test_worked_shared_balance(spark):
    d, D = dt.date, Decimal
    rows = [
        (1, 1, d(2026, 4, 1), "A", "B", D("1000"), D("1000"), D("0.7"), D("700"), D("300"), D("300"), "x", True, False, False),
        (2, 1, d(2026, 9, 15), "B", "A", D("200"), D("200"), D("0.7"), D("140"), D("60"), D("140"), "x", False, False, False),
        (3, 1, d(2026, 10, 1), "A", "B", D("500"), D("500"), D("0.7"), D("350"), D("150"), D("150"), "x", False, False, True),
        (4, 1, d(2027, 3, 31), "B", "A", D("100"), D("100"), D("1"), D("0"), D("0"), D("100"), "Payment", False, True, False),
        (5, 1, d(2027, 4, 1), "A", "B", D("900"), D("900"), D("0.7"), D("630"), D("270"), D("270"), "x", False, False, False),
        (6, 2, None, "A", "B", D("1"), D("1"), D("1"), D("1"), D("0"), D("0"), "x", False, False, False),
    ]
    split = spark.createDataFrame(rows, SPLIT_DDL)
    s = {r.ledger_id: r for r in shared.shared_summary(split, 2026).collect()}
    assert (s[1].net_balance, s[1].a_paid, s[1].b_paid) == (D("60.00"), D("1000.00"), D("200.00"))
    assert (s[2].net_balance, s[2].a_paid, s[2].b_paid) == (D("0.00"), D("0.00"), D("0.00"))
    years = sorted((r.ledger_id, r.fiscal_year, r.rank) for r in shared.fiscal_years(split, d(2027, 1, 1)).collect())
    assert years == [(1, 2026, 2), (1, 2027, 1), (2, 2026, 1)]
    share_a, share_b, balance = shared.money.split_shares(F.lit(D("1000")), F.lit(D("0.7")), F.lit("A"))
    r = spark.range(1).select(share_a.alias("a"), share_b.alias("b"), balance.alias("bal")).first()
    assert (r.a, r.b, r.bal) == (D("700.00"), D("300.00"), D("300.00"))


def test_generated_rows_and_rerun(spark):
    D = Decimal
    defs = spark.createDataFrame(
        [(1, 1, "Rent", None, D("12000"), "Housing", "Rent", "Expense", "M", 12, "Y", D("0.5"), True, None),
         (2, 1, "Gym", None, D("100"), "Health", "Gym", "Expense", None, 0, "N", None, True, dt.date(2027, 1, 1)),
         (3, 1, "Old", None, D("100"), "Health", "Gym", "Expense", "M", 1, "N", None, False, None),
         (4, 1, "Tv", None, D("100.05"), "Fun", "Tv", "Expense", "M", 2, "N", D("0"), True, dt.date(2026, 12, 31))],
        "id BIGINT, ledger_id BIGINT, entry_text STRING, merchant STRING, amount DECIMAL(12,2), category STRING, "
        "sub_category STRING, spend_type STRING, cadence STRING, divide_by INT, shared_expense STRING, "
        "share_ratio DECIMAL(6,4), active BOOLEAN, last_generated DATE",
    )
    as_of = dt.date(2027, 1, 1)
    out = {r.definition_id: r for r in recurring.generate_recurring(defs, as_of).collect()}
    assert sorted(out) == [1, 4]
    assert (out[1].entry_date, out[1].time_period, out[1].monthly_amount, out[1].final_amount) == (
        as_of, "Jan-2027", D("1000.00"), D("500.00"))
    assert (out[4].monthly_amount, out[4].final_amount, out[4].exclude_from_training) == (D("50.03"), D("50.03"), True)
    again = recurring.generate_recurring(recurring.mark_generated(defs, as_of), as_of)
    assert again.count() == 0
