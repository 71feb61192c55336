-- Every transaction with the item version and the member state that held when it was made.
WITH trn AS (SELECT DISTINCT trn_id, membership_id, item_code, trn_date, status_code FROM trn_details),
last_payment AS (
  SELECT trn_id, payment_status_code FROM payment_attempts
  QUALIFY row_number() OVER (PARTITION BY trn_id ORDER BY created_date DESC, payment_id DESC) = 1
),
once AS (
  SELECT * FROM user_changes
  QUALIFY row_number() OVER (PARTITION BY user_id, change_seq ORDER BY arrived_at DESC, commit_ts DESC, op DESC, user_type DESC NULLS LAST,
    membership_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email_address DESC NULLS LAST) = 1
),
changes AS (
  SELECT user_id, NULL::BIGINT AS change_seq, NULL::TIMESTAMP AS valid_from, 'start' AS op, user_type, membership_id FROM member_users
  UNION ALL
  SELECT user_id, change_seq, commit_ts, op, user_type, membership_id FROM once
),
states AS (
  SELECT * FROM (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY change_seq NULLS FIRST) AS valid_to FROM changes)
  WHERE op <> 'delete' AND membership_id IS NOT NULL
),
scales AS (SELECT lower(trim(scale_code)) AS scale, arg_min_null(to_kg, scale_code) AS to_kg FROM weight_scale_ref GROUP BY 1),
priced AS (
  SELECT t.trn_id, i.valid_from_date, i.cost, round(i.weight::DECIMAL(22,6) * s.to_kg::DECIMAL(15,9), 9)::DECIMAL(38,9) AS weight_kg
  FROM trn t JOIN item_details i ON i.item_code = t.item_code AND i.valid_from_date <= t.trn_date AND (i.valid_to_date IS NULL OR t.trn_date < i.valid_to_date)
  LEFT JOIN scales s ON s.scale = lower(trim(i.weight_scale_code))
  QUALIFY row_number() OVER (PARTITION BY t.trn_id ORDER BY i.valid_from_date DESC, i.cost DESC NULLS LAST, weight_kg DESC NULLS LAST) = 1
),
held AS (
  SELECT t.trn_id, s.user_id, s.change_seq, s.user_type
  FROM trn t JOIN states s ON s.membership_id = t.membership_id
    AND (s.valid_from IS NULL OR s.valid_from <= t.trn_date) AND (s.valid_to IS NULL OR t.trn_date < s.valid_to)
  QUALIFY row_number() OVER (PARTITION BY t.trn_id ORDER BY s.user_id, s.change_seq DESC NULLS LAST) = 1
)
SELECT t.trn_id, t.membership_id, t.item_code, t.trn_date,
  coalesce(CASE p.payment_status_code WHEN 'successful' THEN 'successful' WHEN 'failed' THEN 'failed'
           WHEN 'cancelled' THEN 'cancelled' WHEN 'in process' THEN 'on hold' END, t.status_code) AS status_code,
  v.valid_from_date, v.cost, v.weight_kg, h.user_id, h.change_seq, h.user_type,
  CASE WHEN t.membership_id IS NULL THEN NULL WHEN h.trn_id IS NOT NULL THEN 'current'
       WHEN t.membership_id IN (SELECT membership_id FROM states) THEN 'other_time' ELSE 'unknown' END AS membership
FROM trn t LEFT JOIN last_payment p USING (trn_id) LEFT JOIN priced v USING (trn_id) LEFT JOIN held h USING (trn_id)
