-- Settlement requests validated in order; valid ones carry the payment's amount as balance.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, ledger_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS j
  FROM edit_requests WHERE action = 'shared.payment'
), f AS (
  SELECT request_id, ledger_id,
         trim(COALESCE(json_extract_string(j, '$.entry_date'), '')) AS dt,
         trim(json_extract_string(j, '$.paid_by')) AS payer,
         trim(json_extract_string(j, '$.owed_by')) AS debtor,
         CASE WHEN json_extract_string(j, '$.amount') IS NULL THEN 0.0
              ELSE TRY_CAST(trim(json_extract_string(j, '$.amount')) AS DOUBLE) END AS amt
  FROM r
), g AS (
  SELECT *, CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END AS day,
         CASE WHEN debtor IN ('A', 'B') THEN debtor WHEN payer = 'A' THEN 'B' ELSE 'A' END AS owed
  FROM f
), v AS (
  SELECT *, CASE WHEN dt = '' THEN 'missing_date' WHEN day IS NULL THEN 'bad_date'
                 WHEN payer IS NULL OR payer NOT IN ('A', 'B') THEN 'bad_payer'
                 WHEN amt IS NULL OR amt <= 0 THEN 'bad_amount'
                 WHEN owed = payer THEN 'same_party' END AS reason
  FROM g
)
SELECT request_id, ledger_id, reason IS NULL AS valid, reason AS reject_reason, CASE WHEN reason IS NULL THEN day END AS entry_date,
       CASE WHEN reason IS NULL THEN payer END AS paid_by,
       CASE WHEN reason IS NULL THEN owed END AS owed_by,
       CASE WHEN reason IS NULL THEN CAST(ROUND(CAST(amt AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amount,
       CASE WHEN reason IS NULL THEN CAST(ROUND(CAST(amt AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS balance
FROM v
