-- Definitions, active definitions and latest generation per ledger.
SELECT ledger_id, COUNT(*) AS definitions, COUNT(*) FILTER (WHERE active) AS active, MAX(last_generated) AS latest_generated
FROM recurring_defs GROUP BY ledger_id
