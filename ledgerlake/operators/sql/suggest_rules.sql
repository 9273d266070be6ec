-- Merchant keys of unmatched, labeled entries that would make good rules.
WITH c AS (
  SELECT trim(regexp_replace(lower(replace(COALESCE(entry_text, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean,
         trim(category, ' ' || chr(9) || chr(160)) AS c, trim(sub_category, ' ' || chr(9) || chr(160)) AS s, trim(spend_type, ' ' || chr(9) || chr(160)) AS t
  FROM ledger_entries
), r AS (
  SELECT trim(regexp_replace(lower(replace(keyword, 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS ck FROM keyword_rules
), pool AS (
  SELECT entry_clean,
         COALESCE(list_filter(string_split(entry_clean, ' '), lambda x: length(x) > 1 AND NOT list_contains(
         ['payment','transfer','upi','neft','rtgs','imps','ach','pos','dr','dc','txn','intl','billpay',
          'hdfc','sbi','icici','axis','kotak','yes','idfc','pnb','bob'], x))[1], 'unknown') AS keyword,
         list_transform([c, s, t], lambda v: array_to_string(list_transform(regexp_extract_all(lower(v), '\p{L}+|\P{L}+'), lambda w: upper(w[1]) || w[2:]), '')) AS labels
  FROM c WHERE c <> '' AND s <> '' AND t <> '' AND NOT EXISTS (SELECT 1 FROM r WHERE r.ck <> '' AND contains(entry_clean, r.ck))
), n AS (
  SELECT k.keyword, p.labels, COUNT(*) AS n
  FROM (SELECT DISTINCT keyword FROM pool WHERE keyword <> 'unknown') k JOIN pool p ON contains(p.entry_clean, k.keyword) GROUP BY ALL
), b AS (
  SELECT keyword, arg_min(labels, (-n, labels)) AS l, CAST(SUM(n) AS BIGINT) AS entries, MAX(n) AS agreeing FROM n GROUP BY 1
)
SELECT keyword, l[1] AS category, l[2] AS sub_category, l[3] AS spend_type, entries, agreeing, agreeing / entries AS confidence
FROM b WHERE entries >= 10 AND agreeing / entries >= 0.8
