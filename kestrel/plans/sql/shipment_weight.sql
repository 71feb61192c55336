-- Kilograms bought per member and day over successful sales, weighed at the valid version.
WITH trn AS (SELECT DISTINCT * FROM trn_details
             WHERE membership_id IS NOT NULL AND lower(trim(status_code)) = 'successful'),
s AS (SELECT lower(trim(scale_code)) AS code, arg_min_null(to_kg, scale_code) AS to_kg FROM weight_scale_ref GROUP BY 1),
versions AS (
  SELECT i.*, round(i.weight::DECIMAL(22,6) * s.to_kg::DECIMAL(15,9), 9)::DECIMAL(38,9) AS weight_kg
  FROM (SELECT DISTINCT * FROM item_details) i LEFT JOIN s ON lower(trim(i.weight_scale_code)) = s.code
),
kg AS (
  SELECT * FROM (
    SELECT t.membership_id, t.trn_date::DATE AS day, v.weight_kg,
           row_number() OVER (PARTITION BY t.trn_id ORDER BY v.valid_from_date DESC NULLS LAST, v.cost DESC NULLS LAST, v.weight_kg DESC NULLS LAST) AS rn
    FROM trn t LEFT JOIN versions v
      ON t.item_code = v.item_code AND v.valid_from_date <= t.trn_date
     AND (v.valid_to_date IS NULL OR t.trn_date < v.valid_to_date)
  ) WHERE rn = 1
)
SELECT membership_id, day, count(*)::BIGINT AS items, sum(weight_kg)::DECIMAL(38,9) AS weight_kg,
       count(*) FILTER (WHERE weight_kg IS NULL)::BIGINT AS unknown_weight
FROM kg GROUP BY membership_id, day
