-- Rows of the busiest run (most rows, ties by smallest key), read back by partition.
WITH r AS (SELECT run_id FROM applications GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
SELECT name, email, date_of_birth, mobile_no, filename FROM applications WHERE run_id = (SELECT run_id FROM r)
