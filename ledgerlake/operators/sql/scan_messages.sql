-- Listed-sender mail received on or after 2026-12-01, one row per message id.
WITH m AS (
  SELECT id, ledger_id, sender,
         CASE WHEN TRY_CAST(internalDate AS BIGINT) IS NULL OR TRY_CAST(internalDate AS BIGINT) = 0
              THEN TIMESTAMPTZ '2027-01-01 00:00:00+00'
              ELSE make_timestamp(TRY_CAST(internalDate AS BIGINT) * 1000) END AS received_at
  FROM mail_messages
  WHERE lower(trim(sender)) IN ('alerts@kestrelbank.example', 'instaalerts@kestrelbank.example')
)
SELECT DISTINCT id AS message_id, ledger_id, sender, received_at FROM m
WHERE received_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
