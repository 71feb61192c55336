-- Pairs of distinct versions of one item whose half-open validity periods overlap.
WITH v AS (
  SELECT item_code, valid_from_date, valid_to_date,
         row_number() OVER (PARTITION BY item_code ORDER BY valid_from_date, valid_to_date NULLS LAST, cost NULLS LAST,
                            item_name, manufacturer_code, weight, weight_scale_code, is_active, created_by,
                            created_date, updated_by, updated_date) AS n
  FROM (SELECT DISTINCT * FROM item_details)
)
SELECT a.item_code, a.valid_from_date AS earlier_from, a.valid_to_date AS earlier_to,
       b.valid_from_date AS later_from, b.valid_to_date AS later_to
FROM v a JOIN v b ON a.item_code = b.item_code AND a.n < b.n
WHERE (a.valid_to_date IS NULL OR b.valid_from_date < a.valid_to_date)
  AND (b.valid_to_date IS NULL OR a.valid_from_date < b.valid_to_date)
  AND (b.valid_to_date IS NULL OR b.valid_from_date < b.valid_to_date)
  AND (a.valid_to_date IS NULL OR a.valid_from_date < a.valid_to_date)
