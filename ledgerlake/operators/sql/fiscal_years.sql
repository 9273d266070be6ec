-- Fiscal years per ledger, newest first; 2026 when a ledger has no dated rows.
WITH y AS (
  SELECT DISTINCT ledger_id, CAST(year(entry_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year
  FROM split_entries WHERE entry_date IS NOT NULL
), l AS (
  SELECT DISTINCT ledger_id FROM split_entries
), a AS (
  SELECT * FROM y UNION ALL
  SELECT ledger_id, 2026 FROM l WHERE ledger_id NOT IN (SELECT ledger_id FROM y)
)
SELECT ledger_id, fiscal_year, ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY fiscal_year DESC) AS rank FROM a
