-- Successful sales per month and membership type.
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
trn AS (SELECT DISTINCT * FROM trn_details), mem AS (SELECT membership_id, arg_min_null(user_type, user_id) AS user_type FROM member_users
        WHERE membership_id IS NOT NULL GROUP BY membership_id)
SELECT strftime(t.trn_date, '%Y-%m') AS month, m.user_type, count(*)::BIGINT AS transactions,
       count(DISTINCT t.membership_id)::BIGINT AS members, sum(c.cost)::DECIMAL(36,6) AS value
FROM trn t LEFT JOIN cur c ON t.item_code = c.item_code LEFT JOIN mem m ON t.membership_id = m.membership_id
WHERE lower(trim(t.status_code)) = 'successful'
GROUP BY 1, 2
