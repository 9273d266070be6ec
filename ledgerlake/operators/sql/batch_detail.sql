-- Items with their transactions, amount override and defaults, numbered per batch.
SELECT i.batch_id, i.transaction_id, i.ledger_id, t.date, t.raw_entry AS entry_raw, t.merchant, t.vpa, t.upi_ref,
       COALESCE(i.amount, t.amount) AS amount, i.pred_category, i.pred_subcategory, i.pred_type, i.pred_confidence,
       i.pred_source, i.category, i.subcategory, i.type, COALESCE(i.cadence, 'O') AS cadence,
       COALESCE(i.divide_by, 1) AS divide_by, COALESCE(i.shared_expense, 'N') AS shared_expense,
       COALESCE(i.share_ratio, 1.0000) AS share_ratio,
       ROW_NUMBER() OVER (PARTITION BY i.batch_id ORDER BY t.date, i.transaction_id) AS ordinal
FROM review_items i JOIN bank_txns t ON t.id = i.transaction_id
