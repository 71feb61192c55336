-- Each transaction priced with the item version valid at its time.
WITH trn AS (SELECT DISTINCT * FROM trn_details), ver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.trn_id, t.membership_id, t.item_code, t.trn_date, t.status_code,
           v.valid_from_date, v.cost, v.weight, v.weight_scale_code,
           row_number() OVER (PARTITION BY t.trn_id ORDER BY v.valid_from_date DESC NULLS LAST, v.cost DESC NULLS LAST) AS rn
    FROM trn t LEFT JOIN (SELECT DISTINCT * FROM item_details) v
      ON t.item_code = v.item_code AND v.valid_from_date <= t.trn_date
     AND (v.valid_to_date IS NULL OR t.trn_date < v.valid_to_date)
  ) WHERE rn = 1
)
SELECT trn_id, item_code, trn_date, valid_from_date, cost FROM ver
