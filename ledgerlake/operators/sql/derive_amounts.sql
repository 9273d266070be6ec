-- Monthly and own-share amounts in integer cents, rounded half away from zero.
WITH base AS (
  SELECT id, ledger_id, CAST(ROUND(amount * 100) AS BIGINT) AS cents,
         CASE WHEN divide_by >= 1 THEN divide_by ELSE 1 END AS d,
         CASE WHEN share_ratio IS NULL OR share_ratio = 0 THEN 10000 ELSE CAST(ROUND(share_ratio * 10000) AS BIGINT) END AS r
  FROM ledger_entries
), m AS (
  SELECT *, CASE WHEN cents >= 0 THEN (2 * cents + d) // (2 * d) ELSE -((2 * (-cents) + d) // (2 * d)) END AS mcents
  FROM base
)
SELECT id, ledger_id,
       CAST(mcents / 100.0 AS DECIMAL(12,2)) AS monthly_amount,
       CAST((CASE WHEN mcents * r >= 0 THEN (mcents * r + 5000) // 10000 ELSE -((-(mcents * r) + 5000) // 10000) END) / 100.0 AS DECIMAL(12,2)) AS final_amount
FROM m
