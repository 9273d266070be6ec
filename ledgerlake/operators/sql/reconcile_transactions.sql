-- Where every stored transaction is now, and whether the ledger has it as often as it should.
WITH held AS (
  SELECT i.transaction_id AS id,
         MIN({'k': CASE b.status WHEN 'complete' THEN 0 WHEN 'reviewed' THEN 1 ELSE 2 END, 'b': b.id}) FILTER (b.id IS NOT NULL) AS batch
  FROM review_items i LEFT JOIN review_batches b ON b.id = i.batch_id GROUP BY 1
), t AS (
  SELECT x.id, x.ledger_id, x.upi_ref, CASE WHEN x.upi_ref IS NULL THEN x.merchant END AS payee,
         CASE WHEN x.upi_ref IS NULL THEN CAST(x.date + INTERVAL 330 MINUTE AS DATE) END AS day, h.id IS NOT NULL AS itemized, h.batch.k AS k, h.batch.b AS batch_id,
         x.id IN (SELECT transaction_id FROM txn_exclusions) AS excluded
  FROM bank_txns x LEFT JOIN held h ON h.id = x.id
), e AS (
  SELECT ledger_id, upi_ref, payee, day, COUNT(*) AS n FROM t WHERE k = 0 GROUP BY ALL
), f AS (
  SELECT ledger_id, upi_ref, CASE WHEN upi_ref IS NULL THEN merchant END AS payee, CASE WHEN upi_ref IS NULL THEN entry_date END AS day, COUNT(*) AS n
  FROM ledger_entries WHERE exclude_from_training IS NOT TRUE GROUP BY ALL
)
SELECT t.id, t.ledger_id,
       CASE WHEN k = 1 THEN 'reviewed' WHEN k = 2 THEN 'pending' WHEN k IS NULL AND itemized THEN 'stranded' WHEN k IS NULL AND excluded THEN 'excluded'
            WHEN k IS NULL THEN 'waiting' WHEN COALESCE(f.n, 0) < e.n THEN 'missing' WHEN f.n > e.n THEN 'repeated' ELSE 'posted' END AS state,
       t.batch_id, e.n AS expected, CASE WHEN k = 0 THEN COALESCE(f.n, 0) END AS found
FROM t
LEFT JOIN e ON k = 0 AND (t.ledger_id, t.upi_ref, t.payee, t.day) IS NOT DISTINCT FROM (e.ledger_id, e.upi_ref, e.payee, e.day)
LEFT JOIN f ON k = 0 AND (t.ledger_id, t.upi_ref, t.payee, t.day) IS NOT DISTINCT FROM (f.ledger_id, f.upi_ref, f.payee, f.day)
