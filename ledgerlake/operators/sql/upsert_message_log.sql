-- The current message-log row per message.
WITH w AS (
  SELECT message_id,
         arg_max({'l': ledger_id, 't': processed_at, 's': status, 'n': notes},
                 (processed_at, status, notes IS NOT NULL, COALESCE(notes, ''))) AS r
  FROM mail_log GROUP BY message_id
)
SELECT message_id, r.l AS ledger_id, r.t AS processed_at, r.s AS status, r.n AS notes FROM w
