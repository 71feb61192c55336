-- Text values longer than the declared column lengths.
SELECT DISTINCT 'trn_details' AS table_name, trn_id::VARCHAR AS row_key, 'membership_id' AS column_name, length(membership_id)::INTEGER AS length FROM trn_details WHERE length(membership_id) > 20
UNION ALL
SELECT DISTINCT 'trn_details' AS table_name, trn_id::VARCHAR AS row_key, 'status_code' AS column_name, length(status_code)::INTEGER AS length FROM trn_details WHERE length(status_code) > 20
UNION ALL
SELECT DISTINCT 'member_users' AS table_name, user_id::VARCHAR AS row_key, 'user_type' AS column_name, length(user_type)::INTEGER AS length FROM member_users WHERE length(user_type) > 20
UNION ALL
SELECT DISTINCT 'member_users' AS table_name, user_id::VARCHAR AS row_key, 'membership_id' AS column_name, length(membership_id)::INTEGER AS length FROM member_users WHERE length(membership_id) > 20
UNION ALL
SELECT DISTINCT 'member_users' AS table_name, user_id::VARCHAR AS row_key, 'first_name' AS column_name, length(first_name)::INTEGER AS length FROM member_users WHERE length(first_name) > 100
UNION ALL
SELECT DISTINCT 'member_users' AS table_name, user_id::VARCHAR AS row_key, 'last_name' AS column_name, length(last_name)::INTEGER AS length FROM member_users WHERE length(last_name) > 100
UNION ALL
SELECT DISTINCT 'member_users' AS table_name, user_id::VARCHAR AS row_key, 'email_address' AS column_name, length(email_address)::INTEGER AS length FROM member_users WHERE length(email_address) > 100
UNION ALL
SELECT DISTINCT 'manufacturers' AS table_name, manufacturer_id::VARCHAR AS row_key, 'name' AS column_name, length(name)::INTEGER AS length FROM manufacturers WHERE length(name) > 100
UNION ALL
SELECT DISTINCT 'member_addresses' AS table_name, address_id::VARCHAR AS row_key, 'address_line_1' AS column_name, length(address_line_1)::INTEGER AS length FROM member_addresses WHERE length(address_line_1) > 100
UNION ALL
SELECT DISTINCT 'member_addresses' AS table_name, address_id::VARCHAR AS row_key, 'address_line_2' AS column_name, length(address_line_2)::INTEGER AS length FROM member_addresses WHERE length(address_line_2) > 100
UNION ALL
SELECT DISTINCT 'member_addresses' AS table_name, address_id::VARCHAR AS row_key, 'postal_code' AS column_name, length(postal_code)::INTEGER AS length FROM member_addresses WHERE length(postal_code) > 20
UNION ALL
SELECT DISTINCT 'member_addresses' AS table_name, address_id::VARCHAR AS row_key, 'address_type_code' AS column_name, length(address_type_code)::INTEGER AS length FROM member_addresses WHERE length(address_type_code) > 20
UNION ALL
SELECT DISTINCT 'member_addresses' AS table_name, address_id::VARCHAR AS row_key, 'is_primary' AS column_name, length(is_primary)::INTEGER AS length FROM member_addresses WHERE length(is_primary) > 1
UNION ALL
SELECT DISTINCT 'item_details' AS table_name, item_code::VARCHAR || '|' || strftime(valid_from_date, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'weight_scale_code' AS column_name, length(weight_scale_code)::INTEGER AS length FROM item_details WHERE length(weight_scale_code) > 20
UNION ALL
SELECT DISTINCT 'item_details' AS table_name, item_code::VARCHAR || '|' || strftime(valid_from_date, '%Y-%m-%d %H:%M:%S.%f') AS row_key, 'is_active' AS column_name, length(is_active)::INTEGER AS length FROM item_details WHERE length(is_active) > 1
