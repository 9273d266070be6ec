-- Rows per ledger and effective period, ranked newest month first.
WITH agg AS (
  SELECT ledger_id, COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) AS effective_period,
         COUNT(*) AS rows
  FROM ledger_entries GROUP BY ALL
), m AS (
  SELECT *, CASE WHEN regexp_matches(effective_period, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$')
                 THEN CAST(strptime('01-' || effective_period, '%d-%b-%Y') AS DATE) END AS period_month
  FROM agg
)
SELECT ledger_id, effective_period, period_month, rows,
       ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY period_month DESC NULLS LAST, effective_period) AS rank
FROM m
