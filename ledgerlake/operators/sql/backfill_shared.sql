-- Mirrors added for shared ledger rows since 2026-04-01 that have none, and repairs of mirrors lacking a monthly amount.
WITH missing AS (
  SELECT l.*, COALESCE(l.monthly_amount, l.amount) AS m, COALESCE(l.share_ratio, 1.0000) AS r
  FROM ledger_entries l
  WHERE l.shared_expense = 'Y' AND l.entry_date >= DATE '2026-04-01'
    AND NOT EXISTS (SELECT 1 FROM split_entries s WHERE s.history_id = l.id)
), broken AS (
  SELECT s.*, COALESCE(l.monthly_amount, l.amount) AS m
  FROM split_entries s JOIN ledger_entries l ON l.id = s.history_id
  WHERE s.monthly_amount IS NULL
)
SELECT id AS history_id, ledger_id, 'added' AS change, 'A' AS paid_by, amount, m AS monthly_amount, r AS share_ratio,
       ROUND(m * r, 2) AS share_a, ROUND(m * (1 - r), 2) AS share_b, ROUND(m * (1 - r), 2) AS balance
FROM missing
UNION ALL
SELECT history_id, ledger_id, 'repaired', paid_by, amount, m, share_ratio,
       ROUND(m * share_ratio, 2), ROUND(m * (1 - share_ratio), 2),
       CASE WHEN paid_by = 'A' THEN ROUND(m * (1 - share_ratio), 2) ELSE ROUND(m * share_ratio, 2) END
FROM broken
