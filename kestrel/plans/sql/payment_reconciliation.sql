-- Transactions whose status disagrees with their payments.
WITH t AS (SELECT DISTINCT trn_id, status_code FROM trn_details),
p AS (SELECT trn_id, count(*) AS attempts, count(*) FILTER (WHERE payment_status_code = 'successful') AS paid
      FROM payment_attempts GROUP BY 1),
j AS (SELECT t.trn_id, t.status_code, coalesce(p.attempts, 0)::BIGINT AS attempts, coalesce(p.paid, 0)::BIGINT AS paid_attempts,
             coalesce(lower(trim(t.status_code)) = 'successful', false) AS ok
      FROM t LEFT JOIN p USING (trn_id))
SELECT trn_id, status_code, attempts, paid_attempts,
       CASE WHEN ok AND paid_attempts = 0 THEN 'unpaid_success' ELSE 'paid_not_success' END AS issue
FROM j WHERE (ok AND paid_attempts = 0) OR (NOT ok AND paid_attempts >= 1)
