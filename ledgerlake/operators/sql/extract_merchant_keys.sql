-- First meaningful token of each ledger entry's cleaned text.
WITH c AS (
  SELECT id, ledger_id, trim(regexp_replace(lower(replace(COALESCE(entry_text, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean
  FROM ledger_entries
)
SELECT id, ledger_id, entry_clean,
       COALESCE(list_filter(string_split(entry_clean, ' '), lambda x: length(x) > 1 AND NOT list_contains(
         ['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl','billpay',
          'hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS merchant_key
FROM c
