-- Sales and successful value per manufacturer of the sold items' current version.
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
SELECT c.manufacturer_code, (SELECT min(name) FROM manufacturers m WHERE m.manufacturer_id = c.manufacturer_code) AS name,
       count(*)::BIGINT AS transactions,
       sum(c.cost) FILTER (WHERE lower(trim(t.status_code)) = 'successful')::DECIMAL(36,6) AS value
FROM trn t LEFT JOIN cur c ON t.item_code = c.item_code
GROUP BY c.manufacturer_code
