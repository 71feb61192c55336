-- Every state of each user with its period.
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, change_seq ORDER BY arrived_at DESC, commit_ts DESC, op DESC, user_type DESC NULLS LAST,
             membership_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email_address DESC NULLS LAST) AS rn
    FROM user_changes
  ) WHERE rn = 1
),
states AS (
  SELECT user_id, NULL::BIGINT AS change_seq, NULL::TIMESTAMP AS valid_from, 'start' AS op, user_type, membership_id, first_name, last_name, email_address FROM member_users
  UNION ALL
  SELECT user_id, change_seq, commit_ts, op, user_type, membership_id, first_name, last_name, email_address FROM once
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY change_seq NULLS FIRST) AS valid_to FROM states)
SELECT user_id, change_seq, valid_from, valid_to, user_type, membership_id, first_name, last_name, email_address FROM periods WHERE op <> 'delete'
