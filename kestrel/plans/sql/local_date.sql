-- Calendar date of each transaction in Singapore (UTC+8 over the data's span).
SELECT DISTINCT trn_id, trn_date, (trn_date + INTERVAL 8 HOUR)::DATE AS local_date FROM trn_details
