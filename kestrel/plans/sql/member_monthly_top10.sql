-- The ten highest-spending members of each month.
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
trn AS (SELECT DISTINCT * FROM trn_details),
s AS (SELECT strftime(t.trn_date, '%Y-%m') AS month, t.membership_id, sum(c.cost)::DECIMAL(36,6) AS spending
      FROM trn t JOIN cur c ON t.item_code = c.item_code WHERE t.membership_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY spending DESC NULLS LAST, membership_id)::INTEGER AS rank,
         membership_id, spending FROM s
) WHERE rank <= 10
