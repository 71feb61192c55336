-- Paid transactions marked successful, stamped by logistics; every row kept.
WITH ids AS (SELECT DISTINCT trn_id FROM payment_attempts WHERE payment_status_code = 'successful'),
t AS (SELECT t.*, (t.trn_id IN (SELECT trn_id FROM ids)) AND (t.status_code IS DISTINCT FROM 'successful') AS chg FROM trn_details t)
SELECT trn_id, membership_id, item_code, trn_date,
       CASE WHEN chg THEN 'successful' ELSE status_code END AS status_code, created_by, created_date,
       CASE WHEN chg THEN 'logistics_ops' ELSE updated_by END AS updated_by,
       CASE WHEN chg THEN TIMESTAMP '2024-01-01 00:00:00' ELSE updated_date END AS updated_date
FROM t
