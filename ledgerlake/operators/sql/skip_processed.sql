-- Each exported message: already logged or not, and what was stored for logged ones.
WITH ids AS (SELECT DISTINCT id, ledger_id FROM mail_messages),
logged AS (SELECT DISTINCT message_id FROM mail_log)
SELECT i.id AS message_id, i.ledger_id, l.message_id IS NOT NULL AS already_processed,
       CASE WHEN l.message_id IS NOT NULL THEN t.merchant END AS stored_merchant,
       CASE WHEN l.message_id IS NOT NULL THEN t.amount END AS stored_amount,
       CASE WHEN l.message_id IS NOT NULL THEN t.type END AS stored_type
FROM ids i LEFT JOIN logged l ON l.message_id = i.id LEFT JOIN bank_txns t ON t.message_id = i.id
