-- Definitions with defaults and their monthly own-share cost (integer cents, half away from zero).
WITH b AS (
  SELECT *, CAST(ROUND(amount * 100) AS BIGINT) AS cents,
         CASE WHEN divide_by >= 1 THEN divide_by ELSE 1 END AS d,
         CASE WHEN share_ratio IS NULL OR share_ratio = 0 THEN 10000 ELSE CAST(ROUND(share_ratio * 10000) AS BIGINT) END AS r
  FROM recurring_defs
), m AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + d) // (2 * d) ELSE -((2 * (-cents) + d) // (2 * d)) END AS mc FROM b
)
SELECT id, ledger_id, entry_text, merchant, amount, category, sub_category, spend_type,
       COALESCE(cadence, 'O') AS cadence, COALESCE(divide_by, 1) AS divide_by, COALESCE(shared_expense, 'N') AS shared_expense,
       COALESCE(share_ratio, 1.0000) AS share_ratio, active, last_generated,
       CAST((CASE WHEN mc * r >= 0 THEN (mc * r + 5000) // 10000 ELSE -((-(mc * r) + 5000) // 10000) END) / 100.0 AS DECIMAL(12,2)) AS monthly_cost,
       ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY active DESC NULLS LAST, id) AS rank
FROM m
