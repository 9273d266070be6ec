-- Keyword rules with defaults, ranked by keyword in code-point order.
SELECT rule_order, keyword, trim(regexp_replace(lower(replace(keyword, 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS keyword_clean,
       COALESCE(category, 'Unknown') AS category, COALESCE(subcategory, 'Unknown') AS subcategory,
       COALESCE(type, 'Unknown') AS type, COALESCE(confidence, 0.0) AS confidence,
       ROW_NUMBER() OVER (ORDER BY keyword COLLATE "C", rule_order) AS rank
FROM keyword_rules
