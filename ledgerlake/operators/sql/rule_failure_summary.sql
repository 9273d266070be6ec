-- Ledger entries no rule matches, grouped with NULL keys kept, ranked per ledger.
WITH c AS (
  SELECT *, trim(regexp_replace(lower(replace(COALESCE(entry_text, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean
  FROM ledger_entries
), k AS (
  SELECT *, COALESCE(list_filter(string_split(entry_clean, ' '), lambda x: length(x) > 1 AND NOT list_contains(
         ['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl','billpay',
          'hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS merchant_key
  FROM c
), r AS (
  SELECT trim(regexp_replace(lower(replace(keyword, 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS ck FROM keyword_rules
), f AS (
  SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ck <> '' AND contains(k.entry_clean, r.ck))
), g AS (
  SELECT ledger_id, entry_clean, merchant_key, merchant, category, sub_category, spend_type, COUNT(*) AS count,
         arg_min(entry_text, (entry_date, entry_text, id)) AS example_text, SUM(amount) AS total_amount,
         MIN(entry_date) AS first_date, MAX(entry_date) AS last_date
  FROM f GROUP BY ALL
)
SELECT *, ROW_NUMBER() OVER (PARTITION BY ledger_id ORDER BY count DESC, entry_clean COLLATE "C",
       merchant_key COLLATE "C" NULLS FIRST, merchant COLLATE "C" NULLS FIRST, category COLLATE "C" NULLS FIRST,
       sub_category COLLATE "C" NULLS FIRST, spend_type COLLATE "C" NULLS FIRST) AS rank
FROM g
