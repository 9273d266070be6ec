-- Transactions in no review item and not excluded.
SELECT id, ledger_id, date, COALESCE(raw_entry, '') AS entry_raw, amount, merchant AS db_merchant, vpa, upi_ref
FROM bank_txns t
WHERE NOT EXISTS (SELECT 1 FROM review_items i WHERE i.transaction_id = t.id)
  AND NOT EXISTS (SELECT 1 FROM txn_exclusions e WHERE e.transaction_id = t.id)
