-- Each item's version valid at 2023-07-01 00:00.
SELECT item_code, item_name, cost, valid_from_date, valid_to_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY item_code
    ORDER BY valid_from_date DESC, cost DESC NULLS LAST, item_name DESC NULLS LAST,
             manufacturer_code DESC NULLS LAST, weight DESC NULLS LAST, weight_scale_code DESC NULLS LAST,
             valid_to_date DESC NULLS LAST, is_active DESC NULLS LAST, created_by DESC NULLS LAST,
             created_date DESC NULLS LAST, updated_by DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM item_details)
  WHERE valid_from_date <= TIMESTAMP '2023-07-01 00:00:00'
    AND (valid_to_date IS NULL OR TIMESTAMP '2023-07-01 00:00:00' < valid_to_date)
) WHERE rn = 1
