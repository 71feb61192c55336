-- Rows, distinct transactions and late transactions per hourly arrival batch.
SELECT strftime(created_date, '%Y%m%d_%H') AS run_id, count(*)::BIGINT AS rows, count(DISTINCT trn_id)::BIGINT AS transactions,
       count(DISTINCT trn_id) FILTER (WHERE trn_date < created_date - INTERVAL 24 HOUR)::BIGINT AS late
FROM trn_details GROUP BY 1
