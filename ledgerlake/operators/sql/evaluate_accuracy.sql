-- Accuracy of all three predicted labels on completed batches, per source and overall.
WITH r AS (
  SELECT i.* FROM review_items i WHERE i.batch_id IN (SELECT id FROM review_batches WHERE status = 'complete')
), c AS (
  SELECT pred_source AS source,
         CASE WHEN lower(trim(category)) = lower(trim(pred_category)) AND lower(trim(subcategory)) = lower(trim(pred_subcategory))
                   AND lower(trim(type)) = lower(trim(pred_type)) THEN 1 ELSE 0 END AS ok
  FROM r WHERE trim(COALESCE(category, '')) <> '' AND trim(COALESCE(subcategory, '')) <> '' AND trim(COALESCE(type, '')) <> ''
)
SELECT source, COUNT(*) AS rows, AVG(ok) AS accuracy FROM c GROUP BY source
UNION ALL
SELECT NULL, COUNT(*), AVG(ok) FROM c
