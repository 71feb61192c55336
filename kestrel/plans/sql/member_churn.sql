-- Per first-purchase cohort: members, and those quiet for more than three months before the history's end.
WITH t AS (SELECT membership_id, trn_date FROM trn_details
           WHERE membership_id IS NOT NULL AND lower(trim(status_code)) = 'successful'),
m AS (SELECT membership_id, min(trn_date) AS first, max(trn_date) AS last FROM t GROUP BY 1),
e AS (SELECT (max(trn_date)::DATE - INTERVAL 3 MONTH)::DATE AS cutoff FROM t)
SELECT strftime(first, '%Y-%m') AS cohort_month, count(*)::BIGINT AS members,
       count(*) FILTER (WHERE last::DATE < (SELECT cutoff FROM e))::BIGINT AS churned,
       (count(*) FILTER (WHERE last::DATE < (SELECT cutoff FROM e)))::DOUBLE / count(*)::DOUBLE AS churn_rate
FROM m GROUP BY 1
