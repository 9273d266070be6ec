-- Batch review and delete commands applied in seq order per batch.
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM edit_requests WHERE action IN ('batch.review', 'batch.delete')
), j AS (
  SELECT r.request_id, r.seq, r.batch_id, r.action, b.status AS s0
  FROM r LEFT JOIN review_batches b ON b.id = r.batch_id
), w AS (
  SELECT *,
         MIN(CASE WHEN action = 'batch.delete' AND s0 IN ('pending', 'reviewed') THEN seq END) OVER (PARTITION BY batch_id) AS first_delete,
         COALESCE(SUM(CASE WHEN action = 'batch.review' THEN 1 END) OVER (
           PARTITION BY batch_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reviews_before
  FROM j
), x AS (
  SELECT *, s0 IS NULL OR (first_delete IS NOT NULL AND first_delete < seq) AS gone FROM w
)
SELECT request_id, seq, batch_id, action,
       CASE WHEN gone THEN 'not_found' WHEN s0 = 'complete' THEN 'rejected_complete'
            WHEN action = 'batch.delete' THEN 'applied'
            WHEN s0 = 'reviewed' OR reviews_before > 0 THEN 'unchanged' ELSE 'applied' END AS result,
       CASE WHEN gone THEN NULL WHEN s0 = 'complete' THEN 'complete'
            WHEN action = 'batch.delete' THEN 'deleted' ELSE 'reviewed' END AS status_after
FROM x
