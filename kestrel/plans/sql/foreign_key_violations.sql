-- Child values with no parent row, per declared relationship.
SELECT 'trn_item' AS relation, item_code::VARCHAR AS child_value, count(*)::BIGINT AS rows FROM trn_details
WHERE item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item_details WHERE item_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'trn_member', membership_id, count(*) FROM trn_details
WHERE membership_id IS NOT NULL AND membership_id NOT IN (SELECT membership_id FROM member_users WHERE membership_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'trn_status', status_code, count(*) FROM trn_details
WHERE status_code IS NOT NULL AND status_code NOT IN (SELECT code FROM code_ref WHERE code_set = 'trn_status') GROUP BY 2
UNION ALL
SELECT 'payment_trn', trn_id::VARCHAR, count(*) FROM payment_attempts
WHERE trn_id IS NOT NULL AND trn_id NOT IN (SELECT trn_id FROM trn_details WHERE trn_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'payment_status', payment_status_code, count(*) FROM payment_attempts
WHERE payment_status_code IS NOT NULL AND payment_status_code NOT IN (SELECT code FROM code_ref WHERE code_set = 'payment_status') GROUP BY 2
UNION ALL
SELECT 'item_manufacturer', manufacturer_code::VARCHAR, count(*) FROM item_details
WHERE manufacturer_code IS NOT NULL AND manufacturer_code NOT IN (SELECT manufacturer_id FROM manufacturers WHERE manufacturer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'item_scale', weight_scale_code, count(*) FROM item_details
WHERE weight_scale_code IS NOT NULL AND weight_scale_code NOT IN (SELECT scale_code FROM weight_scale_ref WHERE scale_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'address_owner', owner_id::VARCHAR, count(*) FROM member_addresses a
WHERE owner_id IS NOT NULL AND NOT (
  (owner_type = 'user' AND owner_id IN (SELECT user_id FROM member_users WHERE user_id IS NOT NULL)) OR
  (owner_type = 'manufacturer' AND owner_id IN (SELECT manufacturer_id FROM manufacturers WHERE manufacturer_id IS NOT NULL)))
GROUP BY 2
UNION ALL
SELECT 'address_type', address_type_code, count(*) FROM member_addresses
WHERE address_type_code IS NOT NULL AND address_type_code NOT IN (SELECT code FROM code_ref WHERE code_set = 'address_type') GROUP BY 2
