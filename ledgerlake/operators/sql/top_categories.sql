-- Top five categories of Nov-2026 per ledger, with the period total.
WITH rows AS (
  SELECT ledger_id,
         COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) AS p,
         CASE WHEN category IS NULL OR TRIM(category) = '' THEN 'Uncategorised' ELSE TRIM(category) END AS category,
         COALESCE(final_amount, amount) AS v
  FROM ledger_entries
), agg AS (
  SELECT ledger_id, category, SUM(v) AS total, COUNT(*) AS count
  FROM rows WHERE p = 'Nov-2026' GROUP BY ledger_id, category
), ranked AS (
  SELECT *, SUM(total) OVER (PARTITION BY ledger_id) AS period_total,
         ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY total DESC, category ASC) AS rank
  FROM agg
)
SELECT ledger_id, rank, category, total, count, period_total FROM ranked WHERE rank <= 5
