-- Batches not complete, newest first per ledger.
SELECT id, ledger_id, row_count, status, created_at, completed_at,
       ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY created_at DESC, id DESC) AS position
FROM review_batches WHERE status <> 'complete'
