-- Winning keyword rule per transaction: longest cleaned keyword inside the combined text, ties by rule order.
WITH t AS (
  SELECT id, ledger_id,
         trim(regexp_replace(lower(replace(COALESCE(raw_entry, ''), 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS entry_clean,
         trim(split_part(vpa, '@', 1)) AS head, vpa
  FROM bank_txns
), h AS (
  SELECT *, CASE WHEN vpa IS NULL OR strpos(vpa, '@') = 0 OR head = '' OR regexp_matches(head, '[0-9]') THEN ''
                 ELSE trim(regexp_replace(lower(regexp_replace(head, '[._-]', ' ', 'g')), '[^a-z]+', ' ', 'g')) END AS vpa_handle
  FROM t
), x AS (
  SELECT id, ledger_id, trim(CASE WHEN vpa_handle <> '' THEN entry_clean || ' ' || vpa_handle ELSE entry_clean END) AS txt FROM h
), r AS (
  SELECT rule_order, keyword, trim(regexp_replace(lower(replace(keyword, 'İ', 'i ')), '[^a-z]+', ' ', 'g')) AS ck,
         COALESCE(category, 'Unknown') AS category, COALESCE(subcategory, 'Unknown') AS subcategory,
         CASE WHEN type IS NULL THEN 'Unknown' ELSE upper(left(type, 1)) || lower(substr(type, 2)) END AS type,
         COALESCE(confidence, 0.0) AS confidence
  FROM keyword_rules
), m AS (
  SELECT x.id, arg_min(r, (-length(r.ck), r.rule_order)) AS w
  FROM x JOIN r ON r.ck <> '' AND contains(x.txt, r.ck) GROUP BY x.id
)
SELECT x.id, x.ledger_id, m.w.keyword AS matched_keyword, m.w.category AS category, m.w.subcategory AS subcategory,
       m.w.type AS type, m.w.confidence AS confidence
FROM x LEFT JOIN m USING (id)
