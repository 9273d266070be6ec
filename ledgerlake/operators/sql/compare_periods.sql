-- Top five categories of Nov-2026 per ledger, each with its Oct-2026 total.
WITH rows AS (
  SELECT ledger_id,
         COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) AS p,
         CASE WHEN category IS NULL OR TRIM(category) = '' THEN 'Uncategorised' ELSE TRIM(category) END AS category,
         COALESCE(final_amount, amount) AS v
  FROM ledger_entries
), cur AS (
  SELECT ledger_id, category, SUM(v) AS total, COUNT(*) AS count
  FROM rows WHERE p = 'Nov-2026' GROUP BY ledger_id, category
), oth AS (
  SELECT ledger_id, category, SUM(v) AS other_total
  FROM rows WHERE p = 'Oct-2026' GROUP BY ledger_id, category
), ranked AS (
  SELECT c.*, o.other_total,
         SUM(c.total) OVER (PARTITION BY c.ledger_id) AS period_total,
         ROW_NUMBER() OVER (PARTITION BY c.ledger_id ORDER BY c.total DESC, c.category ASC) AS rank
  FROM cur c LEFT JOIN oth o USING (ledger_id, category)
)
SELECT ledger_id, rank, category, total, count, period_total, other_total FROM ranked WHERE rank <= 5
