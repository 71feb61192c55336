-- Failed share of payment attempts per payment type and month.
SELECT payment_type, strftime(created_date, '%Y-%m') AS month, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE payment_status_code = 'failed')::BIGINT AS failed,
       (count(*) FILTER (WHERE payment_status_code = 'failed'))::DOUBLE / count(*)::DOUBLE AS failure_rate
FROM payment_attempts GROUP BY 1, 2
