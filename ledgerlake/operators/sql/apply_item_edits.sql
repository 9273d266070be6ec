-- Review items after the latest edit per item replaced its editable fields.
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM edit_requests WHERE action = 'item.update'
), w AS (
  SELECT batch_id, target_id, arg_max({'b': body}, seq).b AS body FROM r GROUP BY batch_id, target_id
), e AS (
  SELECT batch_id, target_id AS transaction_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS j
  FROM w
), i AS (
  SELECT DISTINCT ON (batch_id, transaction_id) * FROM review_items
)
SELECT i.batch_id, i.transaction_id, i.ledger_id, i.pred_category, i.pred_subcategory, i.pred_type, i.pred_confidence,
       i.pred_source,
       CASE WHEN e.j IS NULL THEN i.category ELSE trim(COALESCE(json_extract_string(e.j, '$.category'), '')) END AS category,
       CASE WHEN e.j IS NULL THEN i.subcategory ELSE trim(COALESCE(json_extract_string(e.j, '$.subcategory'), '')) END AS subcategory,
       CASE WHEN e.j IS NULL THEN i.type ELSE trim(COALESCE(json_extract_string(e.j, '$.type'), '')) END AS type,
       CASE WHEN e.j IS NULL THEN i.amount
            ELSE CAST(ROUND(CAST(TRY_CAST(json_extract_string(e.j, '$.amount') AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amount,
       CASE WHEN e.j IS NULL THEN i.cadence ELSE trim(COALESCE(NULLIF(json_extract_string(e.j, '$.cadence'), ''), 'O')) END AS cadence,
       CASE WHEN e.j IS NULL THEN i.divide_by
            ELSE CAST(trunc(COALESCE(NULLIF(TRY_CAST(json_extract_string(e.j, '$.divide_by') AS DOUBLE), 0), 1)) AS INTEGER) END AS divide_by,
       CASE WHEN e.j IS NULL THEN i.shared_expense
            ELSE upper(left(trim(COALESCE(NULLIF(json_extract_string(e.j, '$.shared_expense'), ''), 'N')), 1)) END AS shared_expense,
       CASE WHEN e.j IS NULL THEN i.share_ratio
            ELSE CAST(COALESCE(NULLIF(TRY_CAST(json_extract_string(e.j, '$.share_ratio') AS DOUBLE), 0), 1) AS DECIMAL(6,4)) END AS share_ratio
FROM i LEFT JOIN e USING (batch_id, transaction_id)
