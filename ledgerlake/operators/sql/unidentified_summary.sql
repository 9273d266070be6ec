-- Ledger entries with no merchant key or no rule match, grouped and ranked per ledger.
WITH c AS (
  SELECT *, trim(regexp_replace(lower(replace(COALESCE(entry_text, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean FROM ledger_entries
), k AS (
  SELECT *, COALESCE(list_filter(string_split(entry_clean, ' '), lambda x: length(x) > 1 AND NOT list_contains(
         ['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl','billpay',
          'hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS merchant_key
  FROM c
), r AS (
  SELECT trim(regexp_replace(lower(replace(keyword, 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS ck FROM keyword_rules
), u AS (
  SELECT k.*, CASE WHEN merchant_key = 'unknown' THEN 'merchant_unknown'
                   WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.ck <> '' AND contains(k.entry_clean, r.ck)) THEN 'no_rule_match' END AS reason
  FROM k
), g AS (
  SELECT ledger_id, merchant_key, entry_clean, reason, COUNT(*) AS count,
         arg_min(entry_text, (entry_date, entry_text, id)) AS example_text, SUM(amount) AS total_amount
  FROM u WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT *, ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY count DESC, merchant_key COLLATE "C", entry_clean COLLATE "C", reason) AS rank
FROM g
