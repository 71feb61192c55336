-- Transaction status set from the outcome of the latest payment attempt.
WITH t AS (SELECT DISTINCT * FROM trn_details),
p AS (
  SELECT trn_id, count(*) AS attempts,
         arg_max_null(payment_id, (created_date, payment_id)) AS last_payment_id,
         arg_max_null(payment_status_code, (created_date, payment_id)) AS last_payment_status
  FROM payment_attempts GROUP BY trn_id
),
j AS (
  SELECT t.trn_id, t.status_code, coalesce(p.attempts, 0)::BIGINT AS attempts, p.last_payment_id, p.last_payment_status,
         coalesce(CASE p.last_payment_status WHEN 'successful' THEN 'successful' WHEN 'failed' THEN 'failed'
                  WHEN 'cancelled' THEN 'cancelled' WHEN 'in process' THEN 'on hold' END, t.status_code) AS new_status_code,
         t.updated_by, t.updated_date
  FROM t LEFT JOIN p USING (trn_id)
)
SELECT trn_id, status_code, attempts, last_payment_id, last_payment_status, new_status_code,
       CASE WHEN coalesce(new_status_code <> status_code, true) THEN 'payment_sync' ELSE updated_by END AS updated_by,
       CASE WHEN coalesce(new_status_code <> status_code, true) THEN TIMESTAMP '2024-01-01 00:00:00' ELSE updated_date END AS updated_date
FROM j
