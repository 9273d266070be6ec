-- Ledger rows and their mirrors removed by delete requests, credited to the earliest request.
WITH r AS (
  SELECT target_id, ledger_id, arg_min(request_id, seq) AS request_id
  FROM (SELECT DISTINCT ON (request_id) * FROM edit_requests WHERE action = 'history.delete')
  GROUP BY target_id, ledger_id
), hit AS (
  SELECT r.* FROM r JOIN ledger_entries l ON l.id = r.target_id AND l.ledger_id = r.ledger_id
)
SELECT 'ledger_entries' AS source, target_id AS id, ledger_id, request_id FROM hit
UNION ALL
SELECT 'split_entries', s.id, s.ledger_id, hit.request_id FROM hit JOIN split_entries s ON s.history_id = hit.target_id
