-- Net balance and amounts paid for every ledger and fiscal year it has.
WITH y AS (
  SELECT DISTINCT ledger_id, CAST(year(entry_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year
  FROM split_entries WHERE entry_date IS NOT NULL
), l AS (
  SELECT DISTINCT ledger_id FROM split_entries
), pairs AS (
  SELECT * FROM y UNION ALL
  SELECT ledger_id, 2026 FROM l WHERE ledger_id NOT IN (SELECT ledger_id FROM y)
), s AS (
  SELECT ledger_id, CAST(year(entry_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
         COALESCE(SUM(balance) FILTER (WHERE paid_by = 'A'), 0) - COALESCE(SUM(balance) FILTER (WHERE paid_by = 'B'), 0) AS net_balance,
         COALESCE(SUM(monthly_amount) FILTER (WHERE paid_by = 'A' AND is_payment IS NOT TRUE), 0) AS a_paid,
         COALESCE(SUM(monthly_amount) FILTER (WHERE paid_by = 'B' AND is_payment IS NOT TRUE), 0) AS b_paid
  FROM split_entries WHERE entry_date IS NOT NULL AND is_ignored IS NOT TRUE GROUP BY ALL
)
SELECT p.ledger_id, p.fiscal_year, COALESCE(s.net_balance, 0) AS net_balance, COALESCE(s.a_paid, 0) AS a_paid,
       COALESCE(s.b_paid, 0) AS b_paid
FROM pairs p LEFT JOIN s USING (ledger_id, fiscal_year)
