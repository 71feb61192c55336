-- Catalogue items never sold, or not sold within six months of the latest sale.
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
s AS (SELECT item_code, count(DISTINCT trn_id)::BIGINT AS sales, max(trn_date) AS last_sold
      FROM trn_details WHERE item_code IS NOT NULL GROUP BY 1),
e AS (SELECT (max(trn_date)::DATE - INTERVAL 6 MONTH)::DATE AS cutoff FROM trn_details)
SELECT c.item_code, c.item_name, s.last_sold, coalesce(s.sales, 0)::BIGINT AS sales
FROM cur c LEFT JOIN s ON c.item_code = s.item_code
WHERE s.last_sold IS NULL OR s.last_sold::DATE < (SELECT cutoff FROM e)
