-- Unusable payloads with the first reason that applies.
SELECT payload_id, country, fetched_at, http_status, reason FROM (
  SELECT *, CASE WHEN body IS NULL THEN 'null_body'
                 WHEN NOT json_valid(body) THEN 'bad_json'
                 WHEN json_type(body::JSON) <> 'ARRAY' THEN 'not_array'
                 WHEN http_status IS NULL OR http_status <> 200 THEN 'bad_status' END AS reason
  FROM case_payloads
) WHERE reason IS NOT NULL
