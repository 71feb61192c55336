-- Each distinct item version with the previous version's cost and the change.
WITH v AS (SELECT DISTINCT item_code, valid_from_date, valid_to_date, cost FROM item_details)
SELECT item_code, valid_from_date, valid_to_date, cost,
       row_number() OVER w::INTEGER AS version,
       lag(cost) OVER w AS previous_cost,
       (cost - lag(cost) OVER w)::DECIMAL(27,6) AS cost_change
FROM v WINDOW w AS (PARTITION BY item_code ORDER BY valid_from_date, valid_to_date NULLS LAST, cost NULLS LAST)
