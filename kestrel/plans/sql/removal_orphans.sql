-- Transactions whose item the change log removes.
WITH last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY submitted_at DESC, update_id DESC) AS rn FROM item_updates
  ) WHERE rn = 1
)
SELECT DISTINCT t.trn_id, t.item_code, l.batch_id, l.submitted_at
FROM trn_details t JOIN last l ON t.item_code = l.item_code
WHERE l.action = 'remove' AND l.item_code IN (SELECT item_code FROM item_details)
