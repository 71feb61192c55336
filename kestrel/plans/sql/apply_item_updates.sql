-- Catalogue after the whole change log: each item's last change decides.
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
), last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY submitted_at DESC, update_id DESC) AS rn FROM item_updates
  ) WHERE rn = 1
)
SELECT coalesce(u.item_code, c.item_code) AS item_code,
       CASE WHEN u.action = 'upsert' THEN u.item_name ELSE c.item_name END AS item_name,
       CASE WHEN u.action = 'upsert' THEN u.manufacturer_code ELSE c.manufacturer_code END AS manufacturer_code,
       CASE WHEN u.action = 'upsert' THEN u.cost ELSE c.cost END AS cost,
       CASE WHEN u.action = 'upsert' THEN u.weight ELSE c.weight END AS weight,
       CASE WHEN u.action = 'upsert' THEN u.weight_scale_code ELSE c.weight_scale_code END AS weight_scale_code,
       CASE WHEN u.action = 'upsert' THEN u.submitted_by ELSE c.updated_by END AS updated_by,
       CASE WHEN u.action = 'upsert' THEN u.submitted_at ELSE c.updated_date END AS updated_date
FROM cur c FULL OUTER JOIN last u ON c.item_code = u.item_code
WHERE u.action IS NULL OR u.action = 'upsert'
