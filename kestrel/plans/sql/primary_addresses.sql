-- One address per owner: smallest-id primary, else smallest-id address.
SELECT owner_type, owner_id, count(*) FILTER (WHERE is_primary = 'Y')::BIGINT AS primaries,
       arg_min_null(address_id, (CASE WHEN is_primary = 'Y' THEN 0 ELSE 1 END, address_id)) AS address_id,
       arg_min_null(address_line_1, (CASE WHEN is_primary = 'Y' THEN 0 ELSE 1 END, address_id)) AS address_line_1,
       arg_min_null(postal_code, (CASE WHEN is_primary = 'Y' THEN 0 ELSE 1 END, address_id)) AS postal_code
FROM member_addresses GROUP BY owner_type, owner_id
