-- Cleaned description, payment-address handle and combined text per transaction.
WITH t AS (
  SELECT id, ledger_id,
         trim(regexp_replace(lower(replace(COALESCE(raw_entry, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean,
         trim(split_part(vpa, '@', 1)) AS head, vpa
  FROM bank_txns
), h AS (
  SELECT *, CASE WHEN vpa IS NULL OR strpos(vpa, '@') = 0 OR head = '' OR regexp_matches(head, '[0-9]') THEN ''
                 ELSE trim(regexp_replace(lower(regexp_replace(head, '[._-]', ' ', 'g')), '[^a-z]+', ' ', 'g')) END AS vpa_handle
  FROM t
)
SELECT id, ledger_id, entry_clean, vpa_handle,
       trim(CASE WHEN vpa_handle <> '' THEN entry_clean || ' ' || vpa_handle ELSE entry_clean END) AS text_combined
FROM h
