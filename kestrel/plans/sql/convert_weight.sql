-- Item version weights in kilograms via the weight-scale table (trimmed, case-insensitive code).
WITH s AS (SELECT lower(trim(scale_code)) AS code, arg_min_null(to_kg, scale_code) AS to_kg FROM weight_scale_ref GROUP BY 1)
SELECT i.item_code, i.valid_from_date, i.weight, i.weight_scale_code,
       round(i.weight::DECIMAL(22,6) * s.to_kg::DECIMAL(15,9), 9)::DECIMAL(38,9) AS weight_kg
FROM (SELECT DISTINCT * FROM item_details) i LEFT JOIN s ON lower(trim(i.weight_scale_code)) = s.code
