-- Page 2 (size 25) of each ledger's Nov-2026 rows, with totals; empty pages give one row.
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY entry_date, id) AS n,
         COUNT(*) OVER (PARTITION BY ledger_id) AS total
  FROM ledger_entries WHERE COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) = 'Nov-2026'
), l AS (
  SELECT DISTINCT ledger_id FROM ledger_entries
), t AS (
  SELECT l.ledger_id, COALESCE(MAX(p.total), 0) AS total FROM l LEFT JOIN p USING (ledger_id) GROUP BY l.ledger_id
), listed AS (
  SELECT * FROM p WHERE n BETWEEN 26 AND 50
)
SELECT t.ledger_id, CAST(x.n AS INTEGER) AS n, x.id, x.entry_date, x.entry_text,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.category, '') END AS category,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.sub_category, '') END AS sub_category,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.spend_type, '') END AS spend_type, x.amount,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.cadence, 'O') END AS cadence,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.divide_by, 1) END AS divide_by,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.shared_expense, 'N') END AS shared_expense,
       CASE WHEN x.n IS NOT NULL THEN COALESCE(x.share_ratio, 1.0000) END AS share_ratio,
       x.monthly_amount, x.final_amount, t.total,
       CAST(GREATEST(1, CEIL(t.total / 25.0)) AS INTEGER) AS pages
FROM t LEFT JOIN listed x USING (ledger_id)
