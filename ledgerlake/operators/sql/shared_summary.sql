-- Fiscal 2026 net balance and amounts paid per ledger.
SELECT ledger_id,
       COALESCE(SUM(balance) FILTER (WHERE f AND paid_by = 'A'), 0) - COALESCE(SUM(balance) FILTER (WHERE f AND paid_by = 'B'), 0) AS net_balance,
       COALESCE(SUM(monthly_amount) FILTER (WHERE f AND paid_by = 'A' AND is_payment IS NOT TRUE), 0) AS a_paid,
       COALESCE(SUM(monthly_amount) FILTER (WHERE f AND paid_by = 'B' AND is_payment IS NOT TRUE), 0) AS b_paid
FROM (SELECT *, entry_date >= DATE '2026-04-01' AND entry_date < DATE '2027-04-01' AND is_ignored IS NOT TRUE AS f FROM split_entries)
GROUP BY ledger_id
