-- Categories with sorted subcategories from rules and ledger, plus the spend types.
WITH pairs AS (
  SELECT category, COALESCE(subcategory, '') AS sub FROM keyword_rules WHERE category IS NOT NULL AND category <> ''
  UNION
  SELECT category, COALESCE(sub_category, '') FROM ledger_entries WHERE category IS NOT NULL AND category <> ''
), types AS (
  SELECT DISTINCT spend_type FROM ledger_entries
  WHERE category IS NOT NULL AND category <> '' AND spend_type IS NOT NULL AND spend_type <> ''
)
SELECT 'category' AS kind, category,
       COALESCE(list_sort(list(DISTINCT sub) FILTER (WHERE sub <> '')), []) AS items
FROM pairs GROUP BY category
UNION ALL
SELECT 'types', NULL,
       CASE WHEN (SELECT COUNT(*) FROM types) > 0 THEN (SELECT list_sort(list(spend_type)) FROM types)
            ELSE ['expense', 'income', 'investment', 'transfer'] END
