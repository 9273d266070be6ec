-- For every ledger and month-naming period: top five categories against the previous month.
WITH rows AS (
  SELECT ledger_id,
         COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) AS p,
         CASE WHEN category IS NULL OR TRIM(category) = '' THEN 'Uncategorised' ELSE TRIM(category) END AS category,
         COALESCE(final_amount, amount) AS v
  FROM ledger_entries
), agg AS (
  SELECT ledger_id, p, category, SUM(v) AS total, COUNT(*) AS count FROM rows GROUP BY ALL
), cur AS (
  SELECT *, strftime(strptime('01-' || p, '%d-%b-%Y') - INTERVAL 1 MONTH, '%b-%Y') AS prev
  FROM agg WHERE regexp_matches(p, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$')
), ranked AS (
  SELECT c.ledger_id, c.p AS effective_period, c.category, c.total, c.count, o.total AS other_total,
         SUM(c.total) OVER (PARTITION BY c.ledger_id, c.p) AS period_total,
         ROW_NUMBER() OVER (PARTITION BY c.ledger_id, c.p ORDER BY c.total DESC, c.category ASC) AS rank
  FROM cur c LEFT JOIN agg o ON o.ledger_id = c.ledger_id AND o.p = c.prev AND o.category = c.category
)
SELECT ledger_id, effective_period, rank, category, total, count, period_total, other_total
FROM ranked WHERE rank <= 5
