-- The item timeline after the sales team's changes: versions end where the next one or a removal begins.
WITH last_change AS (
  SELECT * FROM item_updates QUALIFY row_number() OVER (PARTITION BY item_code, submitted_at ORDER BY update_id DESC) = 1
),
events AS (
  SELECT item_code, valid_from_date AS starts_at, NULL AS action, item_name, manufacturer_code, cost, weight, weight_scale_code, valid_to_date AS own_end
  FROM item_details WHERE valid_to_date IS NULL OR valid_to_date > valid_from_date
  UNION ALL
  SELECT item_code, submitted_at, action, item_name, manufacturer_code, cost, weight, weight_scale_code, NULL FROM last_change
),
once AS (
  SELECT * FROM events QUALIFY row_number() OVER (
    PARTITION BY item_code, starts_at
    ORDER BY action IS NULL, cost DESC NULLS LAST, weight DESC NULLS LAST, item_name DESC NULLS LAST,
             manufacturer_code DESC NULLS LAST, weight_scale_code DESC NULLS LAST, own_end DESC NULLS LAST) = 1
),
cut AS (SELECT *, lead(starts_at) OVER (PARTITION BY item_code ORDER BY starts_at) AS following FROM once)
SELECT item_code, starts_at AS valid_from_date, least(own_end, following) AS valid_to_date, item_name, manufacturer_code, cost, weight, weight_scale_code
FROM cut WHERE action IS DISTINCT FROM 'remove'
