-- Purchases per item name and the number of item codes behind it.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY item_code
      ORDER BY valid_from_date DESC, cost DESC NULLS LAST, item_name DESC NULLS LAST,
               manufacturer_code DESC NULLS LAST, weight DESC NULLS LAST, weight_scale_code DESC NULLS LAST,
               valid_to_date DESC NULLS LAST, is_active DESC NULLS LAST, created_by DESC NULLS LAST,
               created_date DESC NULLS LAST, updated_by DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM item_details)
  ) WHERE rn = 1
),
trn AS (SELECT DISTINCT * FROM trn_details)
SELECT c.item_name, count(*)::BIGINT AS frequent_buy, count(DISTINCT c.item_code)::BIGINT AS items
FROM trn t JOIN cur c ON t.item_code = c.item_code
GROUP BY c.item_name
