-- Legacy workbook rows with their import outcome; the first of repeated rows is inserted.
WITH r AS (
  SELECT DISTINCT ON (file_name, row_no, sheet) * FROM sheet_rows
  WHERE strpos(file_name, '/expenses_') > 0 AND sheet = 'Sheet1' AND row_no >= 2
), c AS (
  SELECT file_name, row_no, ledger_id,
         trim(COALESCE(cells[1], '')) AS d, trim(COALESCE(cells[2], '')) AS e, trim(COALESCE(cells[3], '')) AS x,
         trim(COALESCE(cells[4], '')) AS cat, trim(COALESCE(cells[5], '')) AS t, trim(COALESCE(cells[6], '')) AS a,
         COALESCE(cells[4] = cells[1], FALSE) AS flagged
  FROM r
), p AS (
  SELECT *,
         CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
              TRY_CAST(printf('%04d-%02d-%02d',
                 CASE WHEN CAST(split_part(d, '/', 3) AS INTEGER) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(d, '/', 3) AS INTEGER),
                 CAST(split_part(d, '/', 2) AS INTEGER), CAST(split_part(d, '/', 1) AS INTEGER)) AS DATE) END AS day,
         TRY_CAST(replace(a, ',', '') AS DOUBLE) AS num
  FROM c
), k AS (
  SELECT *, CASE WHEN bad IS NULL THEN ROW_NUMBER() OVER (
              PARTITION BY ledger_id, day, COALESCE(NULLIF(e, ''), ''), TRY_CAST(replace(a, ',', '') AS DECIMAL(12,2))
              ORDER BY bad IS NULL DESC, file_name, row_no) END AS rn
  FROM p JOIN (SELECT file_name, row_no, CASE WHEN d = '' OR a = '' THEN 'missing' WHEN day IS NULL THEN 'bad_date'
                 WHEN num IS NULL THEN 'bad_amount' END AS bad FROM p) USING (file_name, row_no)
)
SELECT file_name, row_no, ledger_id,
       COALESCE(bad, CASE WHEN rn = 1 THEN 'inserted' ELSE 'duplicate' END) AS outcome, flagged,
       CASE WHEN bad IS NULL THEN day END AS entry_date,
       NULLIF(e, '') AS entry_text, NULLIF(x, '') AS sub_category, NULLIF(cat, '') AS category, NULLIF(t, '') AS spend_type,
       CASE WHEN bad IS NULL THEN TRY_CAST(replace(a, ',', '') AS DECIMAL(12,2)) END AS amount
FROM k
