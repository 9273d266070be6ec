-- New manual entries and recurring definitions: valid with defaults, or the first failing check.
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM edit_requests
  WHERE action IN ('history.create', 'recurring.create', 'recurring.replace')
), b AS (
  SELECT request_id, ledger_id, action,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS j
  FROM r
), f AS (
  SELECT *, action = 'history.create' AS hist,
         trim(COALESCE(json_extract_string(j, '$.entry_text'), '')) AS txt,
         trim(COALESCE(json_extract_string(j, '$.entry_date'), '')) AS dt,
         json_extract_string(j, '$.amount') AS amt
  FROM b
), v AS (
  SELECT *, CASE WHEN txt = '' THEN 'missing_text'
                 WHEN hist AND dt = '' THEN 'missing_date'
                 WHEN amt IS NULL THEN 'missing_amount'
                 WHEN hist AND (NOT regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR TRY_CAST(dt AS DATE) IS NULL) THEN 'bad_date'
                 WHEN TRY_CAST(trim(amt) AS DOUBLE) IS NULL THEN 'bad_amount' END AS reason
  FROM f
)
SELECT request_id, ledger_id, action, reason IS NULL AS valid, reason AS reject_reason,
       CASE WHEN reason IS NULL AND hist THEN TRY_CAST(dt AS DATE) END AS entry_date,
       CASE WHEN reason IS NULL THEN txt END AS entry_text,
       CASE WHEN reason IS NULL THEN CAST(ROUND(CAST(TRY_CAST(trim(amt) AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amount,
       CASE WHEN reason IS NULL THEN NULLIF(trim(json_extract_string(j, '$.merchant')), '') END AS merchant,
       CASE WHEN reason IS NULL THEN NULLIF(trim(json_extract_string(j, '$.category')), '') END AS category,
       CASE WHEN reason IS NULL THEN NULLIF(trim(json_extract_string(j, '$.sub_category')), '') END AS sub_category,
       CASE WHEN reason IS NULL THEN NULLIF(trim(json_extract_string(j, '$.spend_type')), '') END AS spend_type,
       CASE WHEN reason IS NULL THEN trim(COALESCE(NULLIF(json_extract_string(j, '$.cadence'), ''), 'O')) END AS cadence,
       CASE WHEN reason IS NULL THEN GREATEST(1, CAST(trunc(COALESCE(NULLIF(TRY_CAST(json_extract_string(j, '$.divide_by') AS DOUBLE), 0), 1)) AS INTEGER)) END AS divide_by,
       CASE WHEN reason IS NULL THEN upper(left(trim(COALESCE(NULLIF(json_extract_string(j, '$.shared_expense'), ''), 'N')), 1)) END AS shared_expense,
       CASE WHEN reason IS NULL THEN CAST(COALESCE(NULLIF(TRY_CAST(json_extract_string(j, '$.share_ratio') AS DOUBLE), 0), 1) AS DECIMAL(6,4)) END AS share_ratio,
       CASE WHEN reason IS NULL THEN COALESCE(lower(trim(json_extract_string(j, '$.active'))) NOT IN ('false', '0', ''), TRUE) END AS active
FROM v
