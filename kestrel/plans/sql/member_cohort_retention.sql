-- Members of each first-purchase month active in each later month.
WITH t AS (SELECT DISTINCT trn_id, membership_id, year(trn_date) * 12 + month(trn_date) - 1 AS m FROM trn_details
           WHERE membership_id IS NOT NULL AND lower(trim(status_code)) = 'successful'),
mm AS (SELECT DISTINCT membership_id, m FROM t),
c AS (SELECT membership_id, min(m) AS cohort FROM mm GROUP BY 1),
a AS (SELECT c.cohort, mm.m - c.cohort AS months_since, count(*) AS active FROM mm JOIN c USING (membership_id) GROUP BY 1, 2),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT printf('%04d-%02d', a.cohort // 12, a.cohort % 12 + 1) AS cohort_month, a.months_since::INTEGER AS months_since,
       a.active::BIGINT AS active, z.cohort_size::BIGINT AS cohort_size
FROM a JOIN z USING (cohort)
