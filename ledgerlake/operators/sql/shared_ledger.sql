-- Fiscal 2026 shared rows, newest first per ledger.
SELECT id, ledger_id, entry_date, paid_by, owed_by, amount, monthly_amount, share_ratio, share_a, share_b, balance,
       merchant, settled, is_payment, is_ignored,
       ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY entry_date DESC, id DESC) AS position
FROM split_entries WHERE entry_date >= DATE '2026-04-01' AND entry_date < DATE '2027-04-01'
