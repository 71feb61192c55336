-- Each delivered transaction once, accepted or with the reasons against it.
WITH t AS (SELECT DISTINCT * FROM trn_details),
r AS (
  SELECT *, list_filter([
    CASE WHEN greatest(coalesce(length(membership_id), 0), coalesce(length(status_code), 0), coalesce(length(created_by), 0), coalesce(length(updated_by), 0)) > 20 THEN 'too_long' END,
    CASE WHEN item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item_details) THEN 'unknown_item' END,
    CASE WHEN membership_id IS NOT NULL AND membership_id NOT IN (SELECT membership_id FROM member_users WHERE membership_id IS NOT NULL) THEN 'unknown_member' END,
    CASE WHEN status_code IS NOT NULL AND status_code NOT IN (SELECT code FROM code_ref WHERE code_set = 'trn_status') THEN 'unknown_status' END
  ], lambda x: x IS NOT NULL) AS reasons FROM t
)
SELECT trn_id, membership_id, item_code, trn_date, status_code, created_by, created_date, updated_by, updated_date, len(reasons) = 0 AS accepted, reasons FROM r
