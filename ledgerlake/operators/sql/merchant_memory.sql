-- Latest labels per ledger and merchant key, looked up by each transaction's key.
WITH kl AS (
  SELECT *, COALESCE(list_filter(string_split(trim(regexp_replace(lower(replace(COALESCE(entry_text, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')), ' '),
         lambda x: length(x) > 1 AND NOT list_contains(['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl',
         'billpay','hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS merchant_key
  FROM ledger_entries
), mem AS (
  SELECT ledger_id, merchant_key,
         arg_max({'c': category, 's': sub_category, 't': spend_type, 'i': id},
                 (created_at IS NOT NULL, COALESCE(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), id)) AS m
  FROM kl WHERE merchant_key <> '' GROUP BY ALL
), kt AS (
  SELECT id, ledger_id, COALESCE(list_filter(string_split(trim(regexp_replace(lower(replace(COALESCE(raw_entry, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')), ' '),
         lambda x: length(x) > 1 AND NOT list_contains(['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl',
         'billpay','hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS merchant_key
  FROM bank_txns
)
SELECT kt.id, kt.ledger_id, kt.merchant_key, mem.m.c AS category, mem.m.s AS subcategory, mem.m.t AS type,
       CAST(0.95 AS DOUBLE) AS confidence, mem.m.i AS source_entry_id
FROM kt JOIN mem USING (ledger_id, merchant_key)
