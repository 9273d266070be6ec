-- January 2027 rows for active definitions not generated this month.
WITH b AS (
  SELECT *, CAST(ROUND(amount * 100) AS BIGINT) AS cents,
         CASE WHEN divide_by >= 1 THEN divide_by ELSE 1 END AS d,
         CASE WHEN share_ratio IS NULL OR share_ratio = 0 THEN 10000 ELSE CAST(ROUND(share_ratio * 10000) AS BIGINT) END AS r
  FROM recurring_defs WHERE active AND (last_generated IS NULL OR last_generated < DATE '2027-01-01')
), m AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + d) // (2 * d) ELSE -((2 * (-cents) + d) // (2 * d)) END AS mc FROM b
)
SELECT id AS definition_id, ledger_id, DATE '2027-01-01' AS entry_date, entry_text, merchant, amount, category, sub_category,
       spend_type, 'Jan-2027' AS time_period, COALESCE(cadence, 'O') AS cadence, d AS divide_by,
       CAST(mc / 100.0 AS DECIMAL(12,2)) AS monthly_amount, shared_expense, share_ratio,
       CAST((CASE WHEN mc * r >= 0 THEN (mc * r + 5000) // 10000 ELSE -((-(mc * r) + 5000) // 10000) END) / 100.0 AS DECIMAL(12,2)) AS final_amount,
       TRUE AS exclude_from_training
FROM m
