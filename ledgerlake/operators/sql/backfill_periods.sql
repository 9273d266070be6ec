-- Filled stored period, effective period and its first-of-month date.
SELECT id, ledger_id,
       CASE WHEN NULLIF(TRIM(time_period), '') IS NOT NULL THEN time_period ELSE strftime(entry_date, '%b-%Y') END AS time_period,
       COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')) AS effective_period,
       CASE WHEN regexp_matches(COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')), '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$')
            THEN CAST(strptime('01-' || COALESCE(NULLIF(TRIM(time_period), ''), strftime(entry_date, '%b-%Y')), '%d-%b-%Y') AS DATE) END AS period_month
FROM ledger_entries
