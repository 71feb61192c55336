-- Paid transactions per payment type and month of the first success, and those retried after a failure.
WITH t AS (
  SELECT trn_id,
         arg_min_null(payment_type, (created_date, payment_id)) FILTER (WHERE payment_status_code = 'successful') AS payment_type,
         min((created_date, payment_id)) FILTER (WHERE payment_status_code = 'successful') AS ok,
         min((created_date, payment_id)) FILTER (WHERE payment_status_code = 'failed') AS fail
  FROM payment_attempts GROUP BY trn_id
)
SELECT payment_type, strftime(ok[1], '%Y-%m') AS month, count(*)::BIGINT AS paid,
       count(*) FILTER (WHERE fail IS NOT NULL AND fail < ok)::BIGINT AS after_failure,
       (count(*) FILTER (WHERE fail IS NOT NULL AND fail < ok))::DOUBLE / count(*)::DOUBLE AS share
FROM t WHERE ok IS NOT NULL GROUP BY 1, 2
