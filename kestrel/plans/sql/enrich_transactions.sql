-- Transactions with member, item, manufacturer, status text and primary postal code.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY item_code
      ORDER BY valid_from_date DESC, cost DESC NULLS LAST, item_name DESC NULLS LAST,
               manufacturer_code DESC NULLS LAST, weight DESC NULLS LAST, weight_scale_code DESC NULLS LAST,
               valid_to_date DESC NULLS LAST, is_active DESC NULLS LAST, created_by DESC NULLS LAST,
               created_date DESC NULLS LAST, updated_by DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM item_details)
  ) WHERE rn = 1
),
trn AS (SELECT DISTINCT * FROM trn_details),
mem AS (SELECT membership_id, arg_min_null(user_id, user_id) AS user_id, arg_min_null(user_type, user_id) AS user_type
        FROM member_users WHERE membership_id IS NOT NULL GROUP BY membership_id),
addr AS (SELECT owner_id AS user_id, arg_min_null(postal_code, address_id) AS postal_code FROM member_addresses
         WHERE owner_type = 'user' AND is_primary = 'Y' GROUP BY owner_id),
st AS (SELECT code, min(description) AS description FROM code_ref WHERE code_set = 'trn_status' GROUP BY code),
mf AS (SELECT manufacturer_id, min(name) AS name FROM manufacturers GROUP BY manufacturer_id)
SELECT t.trn_id, t.membership_id, t.item_code, t.trn_date, t.status_code, m.user_id, m.user_type,
       c.item_name, c.manufacturer_code, mf.name AS manufacturer_name, st.description AS status_desc, a.postal_code
FROM trn t
LEFT JOIN cur c ON t.item_code = c.item_code
LEFT JOIN mf ON c.manufacturer_code = mf.manufacturer_id
LEFT JOIN st ON t.status_code = st.code
LEFT JOIN mem m ON t.membership_id = m.membership_id
LEFT JOIN addr a ON m.user_id = a.user_id
