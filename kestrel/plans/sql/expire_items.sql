-- Item versions deactivated once their validity ended by the cut-over instant.
WITH e AS (SELECT *, valid_to_date IS NOT NULL AND valid_to_date <= TIMESTAMP '2024-01-01 00:00:00' AS ended FROM item_details)
SELECT item_code, valid_from_date, valid_to_date,
       CASE WHEN ended THEN 'N' ELSE is_active END AS is_active,
       CASE WHEN ended AND is_active IS DISTINCT FROM 'N' THEN 'item_expiry' ELSE updated_by END AS updated_by,
       CASE WHEN ended AND is_active IS DISTINCT FROM 'N' THEN TIMESTAMP '2024-01-01 00:00:00' ELSE updated_date END AS updated_date
FROM e
