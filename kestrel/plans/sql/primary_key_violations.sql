-- Repeated and NULL primary keys of the commerce tables.
SELECT 'trn_details.trn_id' AS key_name, concat_ws('|', trn_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM trn_details WHERE trn_id IS NOT NULL GROUP BY trn_id HAVING count(*) > 1
UNION ALL
SELECT 'trn_details.trn_id', NULL, (count(*) FILTER (WHERE trn_id IS NULL))::BIGINT FROM trn_details
UNION ALL
SELECT 'payment_attempts.payment_id' AS key_name, concat_ws('|', payment_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM payment_attempts WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_attempts.payment_id', NULL, (count(*) FILTER (WHERE payment_id IS NULL))::BIGINT FROM payment_attempts
UNION ALL
SELECT 'member_users.user_id' AS key_name, concat_ws('|', user_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM member_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'member_users.user_id', NULL, (count(*) FILTER (WHERE user_id IS NULL))::BIGINT FROM member_users
UNION ALL
SELECT 'member_users.membership_id' AS key_name, concat_ws('|', membership_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM member_users WHERE membership_id IS NOT NULL GROUP BY membership_id HAVING count(*) > 1
UNION ALL
SELECT 'member_users.membership_id', NULL, (count(*) FILTER (WHERE membership_id IS NULL))::BIGINT FROM member_users
UNION ALL
SELECT 'manufacturers.manufacturer_id' AS key_name, concat_ws('|', manufacturer_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM manufacturers WHERE manufacturer_id IS NOT NULL GROUP BY manufacturer_id HAVING count(*) > 1
UNION ALL
SELECT 'manufacturers.manufacturer_id', NULL, (count(*) FILTER (WHERE manufacturer_id IS NULL))::BIGINT FROM manufacturers
UNION ALL
SELECT 'item_details.item_code+valid_from_date' AS key_name, concat_ws('|', item_code::VARCHAR, strftime(valid_from_date, '%Y-%m-%d %H:%M:%S.%f')) AS key_text, count(*)::BIGINT AS rows
FROM item_details WHERE item_code IS NOT NULL AND valid_from_date IS NOT NULL GROUP BY item_code, valid_from_date HAVING count(*) > 1
UNION ALL
SELECT 'item_details.item_code+valid_from_date', NULL, (count(*) FILTER (WHERE item_code IS NULL OR valid_from_date IS NULL))::BIGINT FROM item_details
UNION ALL
SELECT 'member_addresses.address_id' AS key_name, concat_ws('|', address_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM member_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'member_addresses.address_id', NULL, (count(*) FILTER (WHERE address_id IS NULL))::BIGINT FROM member_addresses
UNION ALL
SELECT 'code_ref.code_set+code' AS key_name, concat_ws('|', code_set::VARCHAR, code::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM code_ref WHERE code_set IS NOT NULL AND code IS NOT NULL GROUP BY code_set, code HAVING count(*) > 1
UNION ALL
SELECT 'code_ref.code_set+code', NULL, (count(*) FILTER (WHERE code_set IS NULL OR code IS NULL))::BIGINT FROM code_ref
UNION ALL
SELECT 'weight_scale_ref.scale_code' AS key_name, concat_ws('|', scale_code::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM weight_scale_ref WHERE scale_code IS NOT NULL GROUP BY scale_code HAVING count(*) > 1
UNION ALL
SELECT 'weight_scale_ref.scale_code', NULL, (count(*) FILTER (WHERE scale_code IS NULL))::BIGINT FROM weight_scale_ref
UNION ALL
SELECT 'item_updates.update_id' AS key_name, concat_ws('|', update_id::VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM item_updates WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(*) > 1
UNION ALL
SELECT 'item_updates.update_id', NULL, (count(*) FILTER (WHERE update_id IS NULL))::BIGINT FROM item_updates
